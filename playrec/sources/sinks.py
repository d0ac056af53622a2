"""Sinks: JSON-lines datasets, JDBC serving tables and SQL views."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTable:
    """A serving table reached over JDBC."""

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Replace the JSON-lines dataset at ``path``; NULL fields are written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_jdbc(df: DataFrame, target: JdbcTable) -> None:
    """Replace the rows of a serving table and keep its definition.

    ``truncate`` makes the overwrite empty the table instead of dropping and
    recreating it, so indexes and grants on it survive.
    """
    props = {**dict(target.properties), "truncate": "true"}
    df.write.jdbc(url=target.url, table=target.table, mode="overwrite", properties=props)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Name each DataFrame as a temporary view; a repeated name replaces the old view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
