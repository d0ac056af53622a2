"""Estimated friend reach and owners by month, against exact sets."""

from collections import defaultdict

import pytest
from playrec.sources.tables import Tables
from playrec.streaming.owners import game_owner_history, game_owner_history_of
from tests.compare import data_dir


def exact_owners(rows):
    months = defaultdict(lambda: defaultdict(set))
    for r in rows:
        for game in r["games"] or []:
            if game["appid"] is not None:
                months[game["appid"]][r["fetched_at"].date().replace(day=1)].add(r["steamid"])
    for appid, by_month in months.items():
        so_far = set()
        for month in sorted(by_month):
            so_far |= by_month[month]
            yield (appid, month), (len(by_month[month]), len(so_far))


def assert_close(got, rows):
    got = {(r["appid"], r["month"]): (r["owners_in_month"], r["owners_so_far"]) for r in got.collect()}
    want = dict(exact_owners(rows))
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= max(1, 0.05 * b) for key in want for a, b in zip(got[key], want[key]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_owners_are_close_to_exact_sets(spark, scale):
    root = data_dir(scale)
    assert_close(game_owner_history(spark, root), Tables(spark, root).library_history.collect())


def test_later_runs_read_new_snapshots_only(spark, tmp_path):
    history = Tables(spark, data_dir("sf0.001")).library_history
    late, overlapping = history.where("crc32(steamid) % 2 = 1 OR day(fetched_at) < 9"), history.where("crc32(steamid) % 2 = 0")
    read = []
    for part in late, overlapping, None:
        if part is not None:
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/snapshots")
        result = game_owner_history_of(spark, f"{tmp_path}/snapshots", f"{tmp_path}/out")
        assert_close(result, history.collect() if len(read) else late.collect())
        read.append(len(list((tmp_path / "out/_checkpoint/commits").glob("[0-9]*"))))
    assert read == [1, 2, 2]
