"""Erase users from every topic, snapshot table and the message log."""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from playrec.functions.json import is_json_object, string_field, utf8_text
from playrec.session import work_dir
from playrec.sources.tables import Tables, table_path

#: The tables that hold personal data, each with the ids that make a row someone's.
OWNERS = {
    "user_idx": lambda: [F.col("user_id")],
    "user_summary": lambda: [F.col("steamid"), string_field("payload", "steamid")],
    "user_owned_games": lambda: [F.col("steamid")],
    "user_friend_list": lambda: [F.col("steamid")],
    "user_recently_played_games": lambda: [F.col("steamid")],
    "library_history": lambda: [F.col("steamid")],
    "recent_history": lambda: [F.col("steamid")],
    "messages": lambda: [F.when(is_json_object(utf8_text("value")), string_field(utf8_text("value"), name)) for name in ("steamid", "user_id")],
}
FRIENDS = "user_friend_list"
MESSAGE = ["topic", "partition", "offset"]


def public_users(summaries: DataFrame) -> DataFrame:
    """``user_id``: the users whose summary has the visibility state 1."""
    state = F.from_json("payload", "communityvisibilitystate variant")["communityvisibilitystate"]
    number = F.schema_of_variant(state).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    visible = F.when(number, F.try_variant_get(state, "$", "double") == 1)
    return summaries.where(visible).select(string_field("payload", "steamid").alias("user_id")).where("user_id IS NOT NULL").distinct()


def with_owner_mark(rows: DataFrame, owners: list[Column], ids: DataFrame) -> DataFrame:
    """``rows`` with ``_theirs``: whether one of the ``owners`` columns holds one of the distinct ``ids``."""
    marks = []
    for i, owner in enumerate(owners):
        rows = rows.withColumn(f"_owner{i}", owner).join(ids.select(F.col("user_id").alias(f"_id{i}")), F.col(f"_owner{i}") == F.col(f"_id{i}"), "left")
        marks.append(F.col(f"_id{i}").isNotNull())
    kept = [c for c in rows.columns if not c.startswith(("_owner", "_id"))]
    return rows.select(*kept, reduce(Column.__or__, marks).alias("_theirs"))


def messages_naming(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """The keys of messages that are no JSON object and contain one of ``ids`` anywhere.

    Every part of the value that is as long as some id is looked up, byte by
    byte.  Ids have few lengths, and few messages are no JSON objects.
    """
    lengths = [r["n"] for r in ids.select(F.octet_length("user_id").alias("n")).distinct().collect() if r["n"]]
    wanted = ids.select(F.encode("user_id", "UTF-8").alias("part"))
    other = messages.where(F.col("value").isNotNull() & ~is_json_object(utf8_text("value")))
    found = []
    for n in lengths:
        starts = F.sequence(F.lit(1), F.octet_length("value") - n + 1)
        placed = other.where(F.octet_length("value") >= n).select(*MESSAGE, "value", F.explode(starts).alias("at"))
        found.append(placed.select(*MESSAGE, F.expr(f"substring(value, at, {n})").alias("part")).join(wanted, "part", "left_semi").select(*MESSAGE))
    return reduce(DataFrame.unionByName, found, messages.select(*MESSAGE).limit(0)).distinct()


def forgotten_friends(rows: DataFrame, key: list[str], friend_ids: Column, ids: DataFrame) -> DataFrame:
    """``key, _gone``: per key, which of the listed friends are in ``ids``; at most the friends of one list."""
    listed = rows.select(*key, F.explode(friend_ids).alias("user_id")).distinct()
    return listed.join(ids, "user_id", "left_semi").groupBy(*key).agg(F.collect_set("user_id").alias("_gone"))


def without_friends(text: str, gone: set[str]) -> str:
    """The JSON object ``text`` without the elements of ``friends`` whose steamid is in ``gone``; all else stays as written."""
    read, blank = json.JSONDecoder(strict=False).raw_decode, " \t\r\n"

    def skip(at: int, marks: str) -> int:
        while text[at] in marks:
            at += 1
        return at

    out, copied, at = [], 0, skip(text.index("{") + 1, blank)
    while text[at] != "}":
        name, at = read(text, at)
        at = skip(at, blank + ":")
        if name == "friends" and text[at] == "[":
            kept, start = [], at + 1
            at = skip(start, blank)
            while text[at] != "]":
                friend, end = read(text, at)
                if not (isinstance(friend, dict) and isinstance(friend.get("steamid"), str) and friend["steamid"] in gone):
                    kept.append(text[at:end])
                at = skip(end, blank + ",")
            out += [text[copied:start], ",".join(kept)]
            copied, at = at, at + 1
        else:
            _, at = read(text, at)
        at = skip(at, blank + ",")
    return "".join([*out, text[copied:]])


@F.pandas_udf(T.StringType())
def rewritten(texts: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else without_friends(t, set(g)) for t, g in zip(texts, gone)], dtype=object)


def _without_users(name: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` of table ``name`` as they shall be, with ``_theirs`` (to delete) and ``_changed`` (lost friends)."""
    columns = rows.columns
    marked = with_owner_mark(rows, OWNERS[name](), ids)
    if name == FRIENDS:
        gone = forgotten_friends(rows, ["steamid"], F.col("friends.steamid"), ids)
        lost = lambda f: F.coalesce(F.array_contains("_gone", f["steamid"]), F.lit(False))
        marked = marked.join(gone, "steamid", "left").withColumn("_changed", F.coalesce(F.exists("friends", lost), F.lit(False)))
        return marked.withColumn("friends", F.when(F.col("_changed"), F.filter("friends", lambda f: ~lost(f))).otherwise(F.col("friends"))).select(*columns, "_theirs", "_changed")
    if name == "messages":
        text = utf8_text("value")
        naming = messages_naming(rows, ids).withColumn("_named", F.lit(True))
        listed = F.from_json(text, "friends array<variant>")["friends"]
        steamid = lambda f: F.try_variant_get(f, "$.steamid", "variant")
        names = F.transform(F.filter(listed, lambda f: F.schema_of_variant(steamid(f)) == "STRING"), lambda f: F.variant_get(f, "$.steamid", "string"))
        lists = rows.where((F.col("topic") == FRIENDS) & is_json_object(text))
        gone = forgotten_friends(lists, MESSAGE, names, ids)
        marked = marked.join(naming, MESSAGE, "left").join(gone, MESSAGE, "left")
        marked = marked.withColumn("_theirs", F.col("_theirs") | F.col("_named").isNotNull()).withColumn("_changed", F.col("_gone").isNotNull())
        # Only changed texts are handed to Python.
        new = rewritten(F.when(F.col("_changed"), text), F.col("_gone"))
        return marked.withColumn("value", F.coalesce(F.encode(new, "UTF-8"), F.col("value"))).select(*columns, "_theirs", "_changed")
    return marked.select(*columns, "_theirs", F.lit(False).alias("_changed"))


def forget_users_of(tables: dict[str, DataFrame], ids: DataFrame, out_dir: str) -> DataFrame:
    """Write each table without the users in ``ids`` below ``out_dir``; say how many rows that took.

    ``ids`` has a text column ``user_id``, compared exactly; NULL and empty ids
    name nobody.  Rows of these users are deleted, and so are messages that
    are no JSON objects but contain such an id.  In other users' friend lists,
    also those in messages, only the elements that name them go.  All other
    rows stay as they are, repeated ones too.  Returns ``table_name,
    rows_before, rows_deleted, rows_changed``.
    """
    spark = ids.sparkSession
    ids.select("user_id").where("user_id <> ''").distinct().write.parquet(f"{out_dir}/forgotten_ids")
    wanted = spark.read.parquet(f"{out_dir}/forgotten_ids")
    counts = []
    for name, rows in tables.items():
        result = _without_users(name, rows, wanted)
        n = result.agg(F.count("*").alias("rows"), F.count_if("_theirs").alias("deleted"), F.count_if(~F.col("_theirs") & F.col("_changed")).alias("changed")).first()
        result.where(~F.col("_theirs")).drop("_theirs", "_changed").write.parquet(table_path(out_dir, name))
        counts.append((name, n["rows"], n["deleted"], n["changed"]))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_deleted bigint, rows_changed bigint")


def forget_users(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Write all tables without the users in ``ids``; by default those with a public profile."""
    found = Tables(spark, root)
    tables = {name: getattr(found, name) for name in OWNERS}
    return forget_users_of(tables, public_users(found.user_summary) if ids is None else ids, work_dir(spark, "forget-users"))
