"""Extraction from captured crawler responses.

The crawler stores every answer it gets in ``responses(kind, key, seq, body,
fetched_at)``.  These operators turn those bodies into topic records: the
member links on community pages, the user id on each profile page, the game
list, store details and the four per-user API answers.  Each handler has its
own fallback for missing keys, JSON ``null`` values and bodies that are not
JSON at all, so that a bad answer still yields a defined record.

Everything except the HTML walk of member pages is built-in column
expressions.  The HTML walk runs in ``mapInPandas`` over Arrow batches, after
a cheap ``contains`` filter has dropped pages without member blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from playrec.functions.json import has_key, is_json_object, object_keys, path
from playrec.schemas import FRIEND, OWNED_GAME

OWNED_GAMES = T.ArrayType(OWNED_GAME)
FRIENDS = T.ArrayType(FRIEND)

# Default base URLs of the public endpoints; a request URL is its base followed by the key.
DEFAULT_ENDPOINTS: dict[str, str] = {
    "members": "https://community.example/games/members?p=",
    "app_detail": "https://store.example/api/appdetails?appids=",
    "summary": "https://api.example/ISteamUser/GetPlayerSummaries/v2/?steamids=",
    "owned": "https://api.example/IPlayerService/GetOwnedGames/v1/?steamid=",
    "friends": "https://api.example/ISteamUser/GetFriendList/v1/?steamid=",
    "recent": "https://api.example/IPlayerService/GetRecentlyPlayedGames/v1/?steamid=",
}

USER_KINDS = ["summary", "owned", "friends", "recent"]

DEFAULT_COMMUNITY = "https://community.example"


def of_kind(responses: DataFrame, kind: str) -> DataFrame:
    return responses.where(F.col("kind") == kind)


def _empty(dtype: T.DataType):
    return F.array().cast(dtype)


def _object_at(column: str, key: str, fields: T.StructType) -> Column:
    """The object under ``key``, NULL when it is of another type, such as a string that holds JSON."""
    return F.from_json(column, T.StructType([T.StructField(key, fields)]))[key]


# ---------------------------------------------------------------- API answers


def normalize_summary(responses: DataFrame) -> DataFrame:
    """``seq, steamid, payload``: the first player object of each summary answer.

    When the body parses and ``response.players[0]`` is an object, its
    ``steamid`` and its whole text are kept; otherwise the requested key is
    the steamid and the payload is NULL.
    """
    rows = of_kind(responses, "summary")
    player = path("body", "$.response.players[0]")
    first = F.get(F.from_json("body", "response struct<players: array<struct<steamid: string>>>")["response"]["players"], F.lit(0))
    ok = is_json_object("body") & is_json_object(player) & first.isNotNull()
    return rows.select(
        "seq",
        F.when(ok, path(player, "$.steamid")).otherwise(F.col("key")).alias("steamid"),
        F.when(ok, player).alias("payload"),
    )


def normalize_owned(responses: DataFrame) -> DataFrame:
    """``seq, steamid, game_count, games`` from each owned-games answer.

    Both ``game_count`` and ``games`` must be keys of the ``response``
    object; otherwise the record is ``-1, []``, even for a count of 0.
    """
    rows = of_kind(responses, "owned")
    resp = path("body", "$.response")
    keys = object_keys(resp)
    parsed = _object_at("body", "response", T.StructType([T.StructField("game_count", T.LongType()), T.StructField("games", OWNED_GAMES)]))
    ok = is_json_object("body") & parsed.isNotNull() & has_key(keys, "game_count") & has_key(keys, "games")
    return rows.select(
        "seq",
        F.col("key").alias("steamid"),
        F.when(ok, parsed["game_count"]).otherwise(F.lit(-1)).cast("long").alias("game_count"),
        F.when(ok, parsed["games"]).otherwise(_empty(OWNED_GAMES)).alias("games"),
    )


def normalize_friends(responses: DataFrame) -> DataFrame:
    """``seq, steamid, friends`` from each friend-list answer; ``[]`` on any failure."""
    rows = of_kind(responses, "friends")
    fl = path("body", "$.friendslist")
    parsed = _object_at("body", "friendslist", T.StructType([T.StructField("friends", FRIENDS)]))
    ok = is_json_object("body") & parsed.isNotNull() & has_key(object_keys(fl), "friends")
    return rows.select(
        "seq",
        F.col("key").alias("steamid"),
        F.when(ok, parsed["friends"]).otherwise(_empty(FRIENDS)).alias("friends"),
    )


def normalize_recent(responses: DataFrame) -> DataFrame:
    """``seq, steamid, total_count, games`` from each recently-played answer.

    A reported ``total_count`` is kept even when ``games`` is absent (the
    list is then ``[]``); without a count the record is ``-1, []``.
    """
    rows = of_kind(responses, "recent")
    resp = path("body", "$.response")
    keys = object_keys(resp)
    parsed = _object_at("body", "response", T.StructType([T.StructField("total_count", T.LongType()), T.StructField("games", OWNED_GAMES)]))
    valid = is_json_object("body") & parsed.isNotNull()
    has_count = valid & has_key(keys, "total_count")
    has_games = has_count & has_key(keys, "games")
    return rows.select(
        "seq",
        F.col("key").alias("steamid"),
        F.when(has_count, parsed["total_count"]).otherwise(F.lit(-1)).cast("long").alias("total_count"),
        F.when(has_games, parsed["games"]).otherwise(_empty(OWNED_GAMES)).alias("games"),
    )


def latest_per_key(records: DataFrame, key: str = "steamid") -> DataFrame:
    """The record with the highest ``seq`` for each key (one snapshot per user)."""
    best = records.groupBy(key).agg(F.max(F.struct("seq", *[c for c in records.columns if c not in (key, "seq")])).alias("_r"))
    return best.select(key, "_r.*").select(*records.columns)


# ---------------------------------------------------------------- profile pages

PROFILE_ID = r'"steamid":"([0-9]+)"'


def profile_ids(responses: DataFrame) -> DataFrame:
    """``seq, profile_url, user_id``: the first ``"steamid":"<digits>"`` on each profile page."""
    rows = of_kind(responses, "profile").where(F.col("body").isNotNull())
    found = rows.select("seq", F.col("key").alias("profile_url"), F.regexp_extract("body", PROFILE_ID, 1).alias("user_id"))
    return found.where(F.col("user_id") != "")


def first_profile_ids(responses: DataFrame) -> DataFrame:
    """``profile_url, user_id`` from the lowest-seq matching fetch of each URL."""
    ids = profile_ids(responses)
    best = ids.groupBy("profile_url").agg(F.min(F.struct("seq", "user_id")).alias("_b"))
    return best.select("profile_url", F.col("_b.user_id").alias("user_id"))


# ---------------------------------------------------------------- game list and store answers

APP_LIST = T.StructType(
    [T.StructField("applist", T.StructType([T.StructField("apps", T.ArrayType(T.StructType([T.StructField("appid", T.LongType())])))]))]
)


def app_ids(responses: DataFrame) -> DataFrame:
    """``list_key, pos, appid``: every element of each captured game list, in order."""
    rows = of_kind(responses, "app_list").where(is_json_object("body"))
    apps = rows.select(F.col("key").alias("list_key"), F.from_json("body", APP_LIST)["applist"]["apps"].alias("apps"))
    return apps.select("list_key", F.posexplode("apps").alias("pos", "app")).select(
        "list_key", F.col("pos").cast("int").alias("pos"), F.col("app.appid").alias("appid")
    )


DETAIL_ENTRY = T.MapType(T.StringType(), T.StructType([T.StructField("success", T.BooleanType()), T.StructField("data", T.StringType())]))
DETAIL_FIELDS = T.StructType(
    [
        T.StructField("steam_appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("header_image", T.StringType()),
    ]
)


def app_details(responses: DataFrame) -> DataFrame:
    """Catalog records ``steam_appid, name, header_image, payload`` from store answers.

    One record per entry whose ``success`` is the JSON boolean ``true``; the
    fields come from the entry's ``data`` object, whose text is the payload.
    Repeated fetches give repeated records.
    """
    rows = of_kind(responses, "app_detail").where(is_json_object("body"))
    entries = rows.select(F.explode(F.from_json("body", DETAIL_ENTRY)).alias("k", "e"))
    good = entries.where(F.coalesce(F.col("e.success"), F.lit(False)) & is_json_object(F.col("e.data")))
    return good.select(F.from_json(F.col("e.data"), DETAIL_FIELDS).alias("d"), F.col("e.data").alias("payload")).select(
        "d.steam_appid", "d.name", "d.header_image", "payload"
    )


def requested_games(responses: DataFrame) -> DataFrame:
    """``key``: decimal ids of every listed game and every key asked of the store."""
    listed = app_ids(responses).where(F.col("appid").isNotNull()).select(F.col("appid").cast("string").alias("key"))
    asked = of_kind(responses, "app_detail").select("key")
    return listed.unionByName(asked).distinct()


def pending_requests(responses: DataFrame) -> DataFrame:
    """``kind, key, attempts``: store requests with no usable answer yet.

    An answer is usable when its body is a JSON object, whatever its
    ``success`` value, so ``success: false`` is final while a JSON ``null``
    or an error page is retried.  ``attempts`` counts every fetch of the key.
    """
    details = of_kind(responses, "app_detail")
    usable = details.where(is_json_object("body")).select("key")
    attempts = details.groupBy("key").agg(F.count(F.lit(1)).alias("attempts"))
    pending = requested_games(responses).join(usable, "key", "left_anti")
    return pending.join(attempts, "key", "left").select(
        F.lit("app_detail").alias("kind"), "key", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")
    )


# ---------------------------------------------------------------- request table


def request_table(
    spark: SparkSession,
    user_ids: DataFrame,
    game_keys: DataFrame,
    n_pages: int = 500,
    endpoints: Mapping[str, str] | None = None,
) -> DataFrame:
    """``kind, key, url``: every request a crawl makes, each once.

    Member pages ``1..n_pages``, one store request per game key and four API
    requests per user id.  ``endpoints`` maps each kind to its base URL.
    """
    ends = {**DEFAULT_ENDPOINTS, **dict(endpoints or {})}
    pages = spark.range(1, n_pages + 1).select(F.lit("members").alias("kind"), F.col("id").cast("string").alias("key"))
    games = game_keys.where(F.col("key").isNotNull()).select(F.lit("app_detail").alias("kind"), "key")
    users = user_ids.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("key")).distinct()
    per_user = users.select(F.explode(F.array(*[F.lit(k) for k in USER_KINDS])).alias("kind"), "key")
    bases = spark.createDataFrame(list(ends.items()), "kind string, base string")
    rows = pages.unionByName(games.distinct()).unionByName(per_user)
    return rows.join(F.broadcast(bases), "kind", "inner").select("kind", "key", F.concat("base", "key").alias("url"))


# ---------------------------------------------------------------- member pages

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[_Node] = []


class _TreeBuilder(HTMLParser):
    """A small element tree: end tags close the nearest open element of that name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]
        self.in_order: list[_Node] = []

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        self.in_order.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        self.in_order.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return


def _first_child(node: _Node, tag: str) -> _Node | None:
    return next((child for child in node.children if child.tag == tag), None)


def _first_descendant(node: _Node, tag: str) -> _Node | None:
    todo = list(reversed(node.children))
    while todo:
        cur = todo.pop()
        if cur.tag == tag:
            return cur
        todo.extend(reversed(cur.children))
    return None


def page_links(html: str, base: str) -> list[tuple[int, str, str]]:
    """``(pos, profile_url, user_name)`` for the member blocks of one page.

    A block is a ``div`` whose whole ``onclick`` sends the browser to
    ``<base>/id/<word characters>``; blocks are numbered from 0 in document
    order.  From the block three first child ``div``s lead to the link, the
    first ``a`` inside the last of them; a block without it, or whose link is not a ``/id/`` link,
    keeps its number but yields nothing.
    """
    onclick = re.compile(r"top\.location\.href='" + re.escape(base) + r"/id/(\w+)'")
    href_re = re.compile(re.escape(base) + r"/id/(\w+)")
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return []
    out = []
    pos = 0
    for node in builder.in_order:
        if node.tag != "div" or not onclick.fullmatch(node.attrs.get("onclick") or ""):
            continue
        here = pos
        pos += 1
        cur: _Node | None = node
        for _ in range(3):
            cur = _first_child(cur, "div") if cur is not None else None
        link = _first_descendant(cur, "a") if cur is not None else None
        href = link.attrs.get("href") if link is not None else None
        m = href_re.fullmatch(href) if href else None
        if m:
            out.append((here, href, m.group(1)))
    return out


MEMBER_LINKS = T.StructType(
    [
        T.StructField("page", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("profile_url", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)


def member_links(responses: DataFrame, base_url: str = DEFAULT_COMMUNITY, keep_seq: bool = False) -> DataFrame:
    """``page, pos, profile_url, user_name`` for every member block on every member page.

    Only pages that mention an ``onclick`` reach Python; each Arrow batch of
    pages is parsed with the standard HTML parser.  ``keep_seq`` adds the
    fetch's ``seq`` so that repeated fetches of one page can be ordered.
    """
    pages = (
        of_kind(responses, "members")
        .where(F.col("body").isNotNull() & F.col("body").rlike("(?i)onclick"))
        .select(F.col("key").try_cast("long").alias("page"), "seq", "body")
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page, seq, body in zip(batch["page"], batch["seq"], batch["body"]):
                for pos, url, name in page_links(body, base_url):
                    rows.append((page, pos, url, name, seq))
            yield pd.DataFrame(rows, columns=MEMBER_LINKS.fieldNames()).astype(
                {"page": "Int64", "pos": "int32", "seq": "int64"}
            )

    links = pages.mapInPandas(parse, MEMBER_LINKS)
    return links if keep_seq else links.drop("seq")
