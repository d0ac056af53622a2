"""Declared schemas of the topics, the captured responses and the message log.

Every reader applies these instead of inferring, so a field of the wrong type
becomes NULL and fields outside the declaration are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

OWNED_GAME = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("playtime_forever", T.LongType()),
    ]
)

RECENT_GAME = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("playtime_2weeks", T.LongType()),
        T.StructField("playtime_forever", T.LongType()),
    ]
)

FRIEND = T.StructType(
    [
        T.StructField("steamid", T.StringType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("friend_since", T.LongType()),
    ]
)

USER_IDX = T.StructType(
    [T.StructField("user_idx", T.LongType()), T.StructField("user_id", T.StringType())]
)

USER_SUMMARY = T.StructType(
    [T.StructField("steamid", T.StringType()), T.StructField("payload", T.StringType())]
)

USER_OWNED_GAMES = T.StructType(
    [
        T.StructField("steamid", T.StringType()),
        T.StructField("game_count", T.LongType()),
        T.StructField("games", T.ArrayType(OWNED_GAME)),
    ]
)

USER_FRIEND_LIST = T.StructType(
    [
        T.StructField("steamid", T.StringType()),
        T.StructField("friends", T.ArrayType(FRIEND)),
    ]
)

USER_RECENTLY_PLAYED_GAMES = T.StructType(
    [
        T.StructField("steamid", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("games", T.ArrayType(RECENT_GAME)),
    ]
)

GAME_DETAIL = T.StructType(
    [
        T.StructField("steam_appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("header_image", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RESPONSE_HEADERS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("retry_after", T.StringType()),
    ]
)

LIBRARY_HISTORY = T.StructType(
    [
        T.StructField("steamid", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("game_count", T.LongType()),
        T.StructField("games", T.ArrayType(OWNED_GAME)),
    ]
)

TIMED_PLAY = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("playtime_2weeks", T.LongType()),
        T.StructField("playtime_forever", T.LongType()),
    ]
)

RECENT_HISTORY = T.StructType(
    [
        T.StructField("steamid", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("games", T.ArrayType(TIMED_PLAY)),
    ]
)

# The six topics and the schema of their records.
TOPICS: dict[str, T.StructType] = {
    "user_idx": USER_IDX,
    "user_summary": USER_SUMMARY,
    "user_owned_games": USER_OWNED_GAMES,
    "user_friend_list": USER_FRIEND_LIST,
    "user_recently_played_games": USER_RECENTLY_PLAYED_GAMES,
    "game_detail": GAME_DETAIL,
}

# Fields a topic message is parsed into.  A summary or catalog record carries
# the whole original object; parsing a message keeps the declared fields and
# keeps the raw object text for the catalog's payload.
TOPIC_RECORD_FIELDS: dict[str, list[str]] = {
    "user_idx": ["user_idx", "user_id"],
    "user_summary": ["steamid"],
    "user_owned_games": ["steamid", "game_count", "games"],
    "user_friend_list": ["steamid", "friends"],
    "user_recently_played_games": ["steamid", "total_count", "games"],
    "game_detail": ["steam_appid", "name", "header_image"],
}

ALL_TABLES: dict[str, T.StructType] = {
    **TOPICS,
    "responses": RESPONSES,
    "response_headers": RESPONSE_HEADERS,
    "messages": MESSAGES,
    "library_history": LIBRARY_HISTORY,
    "recent_history": RECENT_HISTORY,
}


def message_record_schema(topic: str) -> T.StructType:
    """The struct a message value of ``topic`` is parsed into."""
    schema = TOPICS[topic]
    fields = TOPIC_RECORD_FIELDS[topic]
    return T.StructType([schema[name] for name in fields])
