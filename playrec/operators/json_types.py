"""Schemas of JSON records whose fields are not known beforehand.

Each record gives the type of every value in it, at any depth, under its path.
Tasks sum these up per path, so what is shuffled grows with the number of
different paths and not with the records.  The sums merge by a bitwise or, in any
order.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import from_arrow_schema

#: One bit for each type a value can have; null has none.
BOOLEAN, BIGINT, DOUBLE, STRING, STRUCT, ARRAY = (1 << k for k in range(6))
#: The step of a path from an array to its elements.
ELEMENT = "[]"

STEP = pa.struct([("name", pa.string()), ("element", pa.bool_())])
SUMMARY = pa.schema([("topic", pa.string()), ("steps", pa.list_(STEP)), ("kinds", pa.int32()), ("n_records", pa.int64())])


class _Number(int):
    """A number's type in place of its value."""


def _whole(digits: str) -> _Number:
    fits = len(digits) < 21 and -(1 << 63) <= int(digits) < 1 << 63
    return _Number(BIGINT if fits else DOUBLE)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def value_types(text: str) -> dict[tuple, int]:
    """The kinds found under each path of a JSON object; none for other or broken text.

    A path is a tuple of field names, with ``None`` for the elements of an array.
    """
    try:
        record = json.loads(text, parse_int=_whole, parse_float=lambda _: _Number(DOUBLE), parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return {}
    found: dict[tuple, int] = defaultdict(int)
    if not isinstance(record, dict):
        return found
    open_values = [((name,), value) for name, value in record.items()]
    while open_values:
        path, value = open_values.pop()
        match value:
            case None:
                kind = 0
            case bool():
                kind = BOOLEAN
            case _Number():
                kind = int(value)
            case str():
                kind = STRING
            case dict():
                kind = STRUCT
                open_values += [((*path, name), inner) for name, inner in value.items()]
            case _:
                kind = ARRAY
                open_values += [((*path, None), inner) for inner in value]
        found[path] |= kind
    return found


def summarise_types(records: DataFrame) -> DataFrame:
    """``topic``, ``steps``, ``kinds`` and ``n_records`` for each path in ``records`` (``topic``, ``value`` as text).

    ``n_records`` counts the records with a value other than null there.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds: dict[tuple, int] = defaultdict(int)
            records: dict[tuple, int] = defaultdict(int)
            for topic, text in zip(batch["topic"].to_pylist(), batch["value"].to_pylist()):
                for path, kind in value_types(text).items():
                    kinds[topic, path] |= kind
                    records[topic, path] += kind > 0
            steps = [[{"name": name, "element": name is None} for name in path] for _, path in kinds]
            columns = [[topic for topic, _ in kinds], steps, list(kinds.values()), list(records.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SUMMARY.types)], SUMMARY.names)

    texts = records.select("topic", "value").where("value IS NOT NULL")
    return texts.mapInArrow(summarise, from_arrow_schema(SUMMARY)).groupBy("topic", "steps").agg(F.bit_or("kinds").alias("kinds"), F.sum("n_records").alias("n_records"))


def resolved_types(summary: DataFrame) -> DataFrame:
    """``summary`` with ``type`` in place of ``kinds``, without the paths below one of mixed type.

    Numbers of both kinds are ``double``.  Other mixtures, and paths with nulls alone, are ``string``.
    """
    kinds = F.col("kinds")
    named = F.when(kinds.isin(DOUBLE, DOUBLE | BIGINT), "double")
    for kind, name in ((BOOLEAN, "boolean"), (BIGINT, "bigint"), (STRUCT, "struct"), (ARRAY, "array")):
        named = named.when(kinds == kind, name)
    typed = summary.select("topic", "steps", named.otherwise("string").alias("type"), "n_records")
    mixed = typed.where("type = 'string'").select("topic", F.col("steps").alias("above"))
    above = F.explode(F.expr("transform(sequence(1, size(steps) - 1), n -> slice(steps, 1, n))"))
    inside = typed.where("size(steps) > 1").select("topic", "steps", above.alias("above")).join(mixed, ["topic", "above"], "left_semi")
    return typed.join(inside.select("topic", "steps"), ["topic", "steps"], "left_anti")


def path_name(steps: str) -> str:
    """SQL for a path as text: names joined by dots, ``[]`` for the elements of an array."""
    return f"substring(array_join(transform({steps}, s -> if(s.element, '{ELEMENT}', concat('.', s.name))), ''), 2)"


def schema_of(types: list[tuple[list, str]]) -> T.StructType:
    """The schema with these paths and types, as :func:`resolved_types` gives them for one topic.

    Arrays without elements hold strings, and objects without fields are kept as text.
    """
    plain = {"boolean": T.BooleanType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
    below: dict[tuple, list[tuple]] = defaultdict(list)
    named = {tuple(None if s["element"] else s["name"] for s in steps): kind for steps, kind in types}
    for path in sorted(named, key=lambda p: [s or "" for s in p]):
        below[path[:-1]].append(path)

    def build(path: tuple) -> T.DataType:
        inner = below[path]
        match named.get(path, "struct"):
            case "array":
                return T.ArrayType(build(inner[0]) if inner else T.StringType())
            case "struct" if inner or not path:
                return T.StructType([T.StructField(p[-1], build(p)) for p in inner])
            case kind:
                return plain.get(kind, T.StringType())

    return build(())


def distinctly_named(kind: T.DataType) -> T.DataType:
    """The same type with fields renamed that differ from an earlier one in case only, since tables don't tell these apart."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(distinctly_named(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    taken, fields = {f.name for f in kind}, []
    seen: set[str] = set()
    for field in kind:
        name, n = field.name, 1
        while name.lower() in seen or (n > 1 and name in taken):
            n += 1
            name = f"{field.name}_{n}"
        seen.add(name.lower())
        fields.append(T.StructField(name, distinctly_named(field.dataType)))
    return T.StructType(fields)
