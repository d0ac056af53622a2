"""Message-log jobs against plain-Python brute force over the same rows."""

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from playrec.operators.indexing import preceding_max
from playrec.schemas import TOPIC_RECORD_FIELDS
from tests.compare import data_dir

SCALES = ["sf0.01", "odd"]


def raw_messages(scale):
    return pq.read_table(os.path.join(data_dir(scale), "messages.parquet")).to_pylist()


def as_object(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def expected_status(m):
    if m["value"] is None:
        return "null_value"
    obj = as_object(m["value"])
    if obj is None:
        return "not_json"
    if not set(obj) & set(TOPIC_RECORD_FIELDS[m["topic"]]):
        return "foreign"
    return "ok"


def test_running_maximum_across_many_blocks(spark):
    # Made-up offsets and timestamps: one hot partition and a few small ones.
    rows = []
    for p, n in [(0, 400), (1, 7), (2, 1)]:
        for off in range(n):
            rows.append(("t", p, off, (off * 7919) % 113 + (off // 50) * 40))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts long")
    got = {
        (r["partition"], r["offset"]): r["prev"]
        for r in preceding_max(df, ["topic", "partition"], "offset", "ts", "prev", partitions=13).collect()
    }
    best = {}
    for _, p, off, ts in sorted(rows, key=lambda r: (r[1], r[2])):
        assert got[(p, off)] == best.get(p)
        best[p] = ts if p not in best else max(best[p], ts)
