"""Erasing users, against plain Python over the same rows."""

import json

import pytest

from playrec.plans import forget
from playrec.sources.tables import Tables
from tests.compare import data_dir


def as_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def friends_left(friends, ids):
    return friends and [f for f in friends if not (f and f["steamid"] in ids)]


def expected(name, row, ids):
    """The row as a plain dict without the forgotten users, or None if it goes."""
    row = row.asDict(recursive=True)
    owners = [row.get("steamid"), row.get("user_id")]
    if name == "user_summary":
        owners.append((as_object(row["payload"]) or {}).get("steamid"))
    if name == "messages" and row["value"] is not None:
        value = bytes(row["value"])
        try:
            record = as_object(value.decode())
        except UnicodeDecodeError:
            record = None
        if record is None:
            return None if any(i.encode() in value for i in ids) else row
        owners = [record.get("steamid"), record.get("user_id")]
        if row["topic"] == "user_friend_list" and isinstance(record.get("friends"), list):
            record["friends"] = [f for f in record["friends"] if not (isinstance(f, dict) and f.get("steamid") in ids)]
        row["value"] = record
    if name == "user_friend_list":
        row["friends"] = friends_left(row["friends"], ids)
    return None if any(isinstance(o, str) and o in ids for o in owners) else row


def comparable(name, row):
    if name == "messages" and isinstance(row["value"], (bytes, bytearray)):
        try:
            row["value"] = as_object(bytes(row["value"]).decode()) or bytes(row["value"])
        except UnicodeDecodeError:
            row["value"] = bytes(row["value"])
    return repr(row)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forgotten_users_are_gone_and_all_else_stays(spark, scale, tmp_path):
    found = Tables(spark, data_dir(scale))
    tables = {name: getattr(found, name) for name in forget.OWNERS}
    ids = forget.public_users(found.user_summary)
    public = set()
    for row in found.user_summary.collect():
        payload = as_object(row["payload"]) or {}
        state = payload.get("communityvisibilitystate")
        if isinstance(payload.get("steamid"), str) and state == 1 and state is not True:
            public.add(payload["steamid"])
    assert public and {r["user_id"] for r in ids.collect()} == public
    counts = {r["table_name"]: r for r in forget.forget_users_of(tables, ids, f"{tmp_path}/once").collect()}
    kept = Tables(spark, f"{tmp_path}/once")
    for name, rows in tables.items():
        before = rows.collect()
        want = [row for row in (expected(name, r, public) for r in before) if row is not None]
        got = [r.asDict(recursive=True) for r in getattr(kept, name).collect()]
        assert sorted(comparable(name, r) for r in got) == sorted(comparable(name, r) for r in want), name
        assert (counts[name]["rows_before"], counts[name]["rows_deleted"]) == (len(before), len(before) - len(want))
    assert counts["user_friend_list"]["rows_changed"] > 0
    again = forget.forget_users_of({name: getattr(kept, name) for name in tables}, ids, f"{tmp_path}/twice").collect()
    assert all(r["rows_deleted"] == r["rows_changed"] == 0 for r in again)


def test_only_the_named_friends_are_cut_from_a_text():
    # The ids and texts are made up for the test.
    text = '{ "a" : 1.50, "friends": [ {"steamid":"7", "x":[1e2]} , {"steamid": 7},{"steamid":"8"}, null ], "z":"\\u00e9 ]}" }'
    assert forget.without_friends(text, {"7"}) == '{ "a" : 1.50, "friends": [{"steamid": 7},{"steamid":"8"},null], "z":"\\u00e9 ]}" }'
    assert json.loads(forget.without_friends(text, {"7", "8"}))["friends"] == [{"steamid": 7}, None]
    assert forget.without_friends('{"friends":{}}', {"7"}) == '{"friends":{}}'
    assert forget.without_friends("{}", {"7"}) == "{}"


def test_ids_are_found_inside_broken_messages(spark, tmp_path):
    # Deliberately broken message texts, made up for the test.
    values = [b"\xe276561 x", b"7656", b'{"steamid":"76561"', b'{"other":"76561"}', b"", None, b'["76561"]']
    rows = spark.createDataFrame([("t", 0, i, v, None) for i, v in enumerate(values)], "topic string, partition int, offset bigint, value binary, timestamp timestamp")
    ids = spark.createDataFrame([("76561",), ("",), (None,)], "user_id string")
    counts = forget.forget_users_of({"messages": rows}, ids, str(tmp_path)).first()
    assert tuple(counts) == ("messages", 7, 3, 0)
    assert {r["offset"] for r in spark.read.parquet(f"{tmp_path}/messages.parquet").collect()} == {1, 3, 4, 5}
