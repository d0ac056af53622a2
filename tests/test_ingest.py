"""Crawl ingestion over made-up captured pages and store answers."""

import datetime as dt

from playrec.operators import extract as X

BASE = "https://community.example"
WHEN = dt.datetime(2026, 1, 1)


def member_div(name_in_onclick, href=None, nested=True):
    link = f'<a href="{href}">x</a>' if href else ""
    inner = f"<div><div><div><span>{link}</span></div></div></div>" if nested else "<div></div>"
    return f"<div onclick=\"top.location.href='{BASE}/id/{name_in_onclick}'\">{inner}</div>"


# Made-up member-list pages: good links, a hyphenated name, a numeric profile,
# a block without the nested link and a link to a different host.
PAGE_ONE = "<html><body>" + "".join(
    [
        member_div("Alice_1", f"{BASE}/id/Alice_1"),
        member_div("bad-name", f"{BASE}/id/bad-name"),
        member_div("Émile", f"{BASE}/id/Émile"),
        member_div("Ghost", nested=False),
        member_div("Other", "https://elsewhere.example/id/Other"),
        "<div onclick=\"top.location.href='" + BASE + "/profiles/7656'\"><div><div><div><a href='x'>x</a></div></div></div></div>",
        member_div("Bob", f"{BASE}/id/Bob"),
    ]
) + "</body></html>"


def rows(spark, items):
    data = [(kind, key, seq, body, WHEN) for seq, (kind, key, body) in enumerate(items)]
    return spark.createDataFrame(data, "kind string, key string, seq bigint, body string, fetched_at timestamp")


def test_member_links_follow_the_nested_link(spark):
    resp = rows(spark, [("members", "1", PAGE_ONE), ("members", "2", None), ("members", "3", "<div")])
    got = [(r["page"], r["pos"], r["user_name"]) for r in X.member_links(resp, BASE).orderBy("page", "pos").collect()]
    # Positions count every matching div, including those that give no row.
    assert got == [(1, 0, "Alice_1"), (1, 1, "Émile"), (1, 4, "Bob")]


def test_app_ids_keep_order_and_repeats(spark):
    body = '{"applist":{"apps":[{"appid":10,"name":""},{"appid":"x"},{"name":"n"},{"appid":10}]}}'
    resp = rows(spark, [("app_list", "all", body), ("app_list", "none", "{}"), ("app_list", "bad", "<html>")])
    got = [(r["list_key"], r["pos"], r["appid"]) for r in X.app_ids(resp).orderBy("list_key", "pos").collect()]
    assert got == [("all", 0, 10), ("all", 1, None), ("all", 2, None), ("all", 3, 10)]


def test_catalog_rows_and_pending_backlog(spark):
    listing = '{"applist":{"apps":[{"appid":10},{"appid":20},{"appid":30},{"appid":40},{"appid":50}]}}'
    ok = '{"10":{"success":true,"data":{"steam_appid":10,"name":"Ten","header_image":"h10","extra":[1]}}}'
    resp = rows(
        spark,
        [
            ("app_list", "all", listing),
            ("app_detail", "10", ok),
            ("app_detail", "10", ok),
            ("app_detail", "20", '{"20":{"success":false}}'),
            ("app_detail", "30", "null"),
            ("app_detail", "30", "<html>busy</html>"),
            ("app_detail", "40", '{"40":{"success":"true","data":{"steam_appid":40}}}'),
            ("app_detail", "60", None),
        ],
    )
    catalog = X.app_details(resp).collect()
    assert [(r["steam_appid"], r["name"], r["header_image"]) for r in catalog] == [(10, "Ten", "h10")] * 2
    pending = {(r["key"], r["attempts"]) for r in X.pending_requests(resp).collect()}
    assert pending == {("30", 2), ("50", 0), ("60", 1)}
