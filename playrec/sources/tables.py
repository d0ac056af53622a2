"""Load the service's tables under their declared schemas.

Tables are stored one Parquet dataset per name below a root folder
(``<root>/<name>.parquet``).  Landed topics in JSON-lines form are read by
:mod:`playrec.sources.topics` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playrec.schemas import ALL_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to every table below one root folder, each read once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]
