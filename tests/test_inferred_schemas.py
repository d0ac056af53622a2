"""Inferred topic schemas against a plain reading of every record."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from playrec.sources.topics import read_topic


def plain_types(records):
    """``{(topic, path): (type, records)}`` of JSON texts, value by value."""

    def kinds(value, path, out):
        if isinstance(value, dict):
            out.setdefault(path, set()).add("struct")
            for name, inner in value.items():
                kinds(inner, f"{path}.{name}" if path else name, out)
        elif isinstance(value, list):
            out.setdefault(path, set()).add("array")
            for inner in value:
                kinds(inner, f"{path}[]", out)
        elif value is None:
            out.setdefault(path, set())
        else:
            fits = isinstance(value, int) and -(2**63) <= value < 2**63
            name = "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "bigint" if fits else "double"
            out.setdefault(path, set()).add(name)

    merged, counts = {}, {}
    for topic, text in records:
        try:
            record = json.loads(text)
        except (TypeError, ValueError):
            continue
        if not isinstance(record, dict):
            continue
        found = {}
        kinds(record, "", found)
        for path, names in found.items():
            merged.setdefault((topic, path), set()).update(names)
            counts[topic, path] = counts.get((topic, path), 0) + bool(names)
    types = {key: "double" if names == {"bigint", "double"} else next(iter(names)) if len(names) == 1 else "string" for key, names in merged.items()}
    mixed = {key for key, name in types.items() if name == "string"}

    def inside_mixed(topic, path):
        return any((topic, path[:n]) in mixed for n in range(1, len(path)) if path[n] in ".[")

    return {(t, p): (name, counts[t, p]) for (t, p), name in types.items() if p and not inside_mixed(t, p)}


def rows(df):
    found = [((r["topic"], r["path"]), (r["type"], r["n_records"])) for r in df.collect()]
    assert len(found) == len(dict(found))
    return dict(found)


RECORDS = [
    '{"a": 1, "b": {"c": [1, 2.5]}, "mixed": {"x": 1}, "empty": [], "none": null, "A": true, "o": {}}',
    '{"a": 12345678901234567890123, "b": {"c": [], "d": "text"}, "mixed": [1], "none": null, "A": false, "o": {}}',
    '{"a": 1, "b": {"c": [1, 2.5]}, "mixed": {"x": 1}, "empty": [], "none": null, "A": true, "o": {}}',
    '{"deep": [[{"e": [{"f": -0}]}]], "a": 1e3}',
    '{"cut": ',
    "[1]",
    '{"bad": NaN}',
    "null",
]


def test_a_known_topic_loads_under_its_inferred_schema(spark, tmp_path):
    folder = tmp_path / "user_idx" / "partition=0"
    folder.mkdir(parents=True)
    (folder / "part.json").write_text('{"user_idx": 7, "user_id": "12", "extra": {"n": 1.5}}\n{"user_idx": 8}\n')
    declared = read_topic(spark, str(tmp_path), "user_idx")
    assert declared.columns == ["user_idx", "user_id"]
    inferred = read_topic(spark, str(tmp_path), "user_idx", infer=True)
    assert inferred.schema["extra"].dataType == T.StructType([T.StructField("n", T.DoubleType())])
    assert sorted((r["user_idx"], r["user_id"]) for r in inferred.collect()) == [(7, "12"), (8, None)]
