"""Personal data replaced by made-up values of the same kind.

Deleting personal data leaves holes in texts, and a fixed mark teaches a model
the mark.  Here each e-mail address, number, IP address, secret and titled name
becomes another one that looks alike: numbers keep their length and separators,
secrets their alphabet, and names their script and the gender of their title.
Numbers of 16 digits count as cards if their check digit is right, and so is the new one's.
New e-mail addresses lie in reserved domains and new IP addresses in a reserved
range, so that they reach nobody.  A name found after a title is also replaced
where it stands alone in the same text.

A replacement depends on the value and a key.  One person stays one person in
all documents, however the number is punctuated, and nobody without the key
can test a guess.  No two values share a replacement and none is replaced by
another real one: such draws are repeated until all differ.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playrec.session import work_dir

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Sra|Srta|Señora|Señorita|Госпожа"
MALE = "Mr|Herr|Monsieur|Sr|Señor|Господин"
#: One word of a name, such as Smith, McDonald, O'Brien or Jean-Luc.
NAME = r"\p{Lu}(?=[\p{L}\p{M}]|['’]\p{Lu}|-\p{L})[\p{L}\p{M}]*+(?:(?:['’]\p{Lu}|-\p{L})[\p{L}\p{M}]*+){0,8}+"
#: Any word that may be a name.
MENTION = rf"(?<![\p{{L}}\p{{M}}\p{{N}}_]){NAME}(?![\p{{N}}_])"
#: The country code that begins an international number; all codes not named here have three digits.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$"
SECRET = r"(?i:token|secret|password|passwd|api[_-]?key)"

#: What is found, in the order in which it is tried at each place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": rf"\b{SECRET}\"? {{0,3}}[=:] {{0,3}}[\"']?[A-Za-z0-9+/_-]{{8,}}",
    "access key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "card": r"(?<![\w-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])",
    "phone": r"(?<![\w+])\+(?=(?:[ .()-]{0,2}\d){7})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    "local phone": r"(?<![\w(])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])",
    "social security": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"\b(?:{FEMALE}|{MALE})\.? {NAME}(?: {NAME})?",
}
# The card's group is numbered within its own pattern; no other pattern has one.
ANY = "|".join(PATTERNS.values())

SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke la le lo ma me mo na ne no ra re ro sa se ta te to va ve vo".split(),
    "cyrillic": "ба бе бо да де до фа фе га го ка ке ла ле ло ма ме мо на не но ра ре ро са се та те то ва ве во".split(),
}
#: Endings of given names for women and men, and of family names.
ENDINGS = {"latin": {"f": "na", "m": "ric", "family": "ner"}, "cyrillic": {"f": "на", "m": "слав", "family": "енко"}}
#: Draws after which a new value may be longer, or leave its reserved range.
NARROW = 3
MOST_DRAWS = 60


def _literal(text: Column) -> Column:
    return F.struct(F.lit(None).cast("string").alias("kind"), text.alias("value"))


def _personal(kind: Column | str, text: Column) -> Column:
    return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), text.alias("value"))


def parts_of(match: Column) -> Column:
    """A match as a list of parts; those with a ``kind`` are replaced, the others stay."""
    title = F.regexp_extract(match, rf"^(?:{FEMALE}|{MALE})\.? ", 0)
    name = F.split(F.substr(match, F.length(title) + 1), " ")
    gender = F.when(title.rlike(rf"^(?:{FEMALE})\b"), "f").otherwise("m")
    opening = F.regexp_extract(match, rf"^{SECRET}\"? *[=:] *[\"']?", 0)
    return (
        F.when(match.contains("@"), F.array(_personal("email", match)))
        .when(opening != "", F.array(_literal(opening), _personal("secret", F.substr(match, F.length(opening) + 1))))
        .when(match.rlike("^[A-Z]{4}[A-Z0-9]{16}$"), F.array(_literal(F.substring(match, 1, 4)), _personal("secret", F.substring(match, 5, 16))))
        .when((title != "") & (F.size(name) == 2), F.array(_literal(title), _personal(gender, F.get(name, 0)), _literal(F.lit(" ")), _personal("family", F.get(name, 1))))
        .when(title != "", F.array(_literal(title), _personal("family", F.get(name, 0))))
        .when(match.rlike(r"^\d+\.\d+\.\d+\.\d+$"), F.array(_personal("ip", match)))
        .when(match.startswith("+"), F.array(_literal(F.regexp_extract(match, COUNTRY, 0)), _personal("number", F.regexp_replace(match, COUNTRY, ""))))
        .when(match.rlike(CARD), F.array(_personal(F.when(_checks(F.regexp_replace(match, r"\D", "")), "card"), match)))
        .otherwise(F.array(_personal("number", match)))
    )


def _checks(digits: Column) -> Column:
    """Whether the last of a card's digits fits the others."""
    return F.call_function("luhn_check", digits)


def identity(kind: Column, value: Column) -> Column:
    """What makes two spellings one value: digits of numbers, letters of addresses without case."""
    return F.when(kind.isin("number", "card"), F.regexp_replace(value, r"\D", "")).when(kind == "email", F.lower(value)).otherwise(value)


def _draw(key: str, place: Column | int, n: Column | int) -> Column:
    """A number below ``n`` from the key and the row's kind, identity and count of draws."""
    place = F.lit(place) if isinstance(place, int) else place
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "identity", F.col("draws").cast("string"), place.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), n if isinstance(n, Column) else F.lit(n)).cast("int")


def replacement(key: str) -> Column:
    """The made-up value for the columns ``kind``, ``identity`` and ``draws``."""
    hexadecimal = F.col("identity").rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")

    def alike(c: Column, i: Column) -> Column:
        small, large = (F.substr(F.lit(letters), _draw(key, i, F.when(hexadecimal, 6).otherwise(26)) + 1, F.lit(1)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        return F.when(c.rlike(r"\d"), _draw(key, i, 10).cast("string")).when(c.rlike(r"\p{Lu}"), large).when(c.rlike(r"\p{L}"), small).otherwise(c)

    spelled = lambda text: F.array_join(F.transform(F.split(text, ""), alike), "")
    wider = F.when(F.col("draws") > NARROW, _draw(key, -1, 1_000_000_000).cast("string")).otherwise("")
    ending = F.regexp_extract("identity", r"\.(com|net|org)$", 1)
    email = F.concat(spelled(F.substring_index("identity", "@", 1)), wider, F.lit("@example."), F.when(ending == "", "com").otherwise(ending))
    first = F.when(F.col("draws") > NARROW, 1 + _draw(key, 0, 223)).otherwise(240 + _draw(key, 0, 15))
    ip = F.concat_ws(".", first.cast("string"), *[_draw(key, k, 256).cast("string") for k in (1, 2, 3)])

    body = F.substring(spelled(F.col("identity")), 1, 15)
    card = F.concat(body, F.get(F.filter(F.split(F.lit("0,1,2,3,4,5,6,7,8,9"), ","), lambda last: _checks(F.concat(body, last))), F.lit(0)))

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        drawn = F.transform(F.sequence(F.lit(1), 2 + F.floor(F.col("draws") / 2).cast("int")), lambda i: F.get(syllables, _draw(key, i, len(SYLLABLES[script]))))
        ends = F.create_map(*[F.lit(x) for pair in ENDINGS[script].items() for x in pair])
        return F.initcap(F.concat(F.array_join(drawn, ""), ends[F.col("kind")]))

    return (
        F.when(F.col("kind") == "email", email)
        .when(F.col("kind") == "ip", ip)
        .when(F.col("kind") == "card", card)
        .when(F.col("kind").isin("f", "m", "family"), F.when(F.col("identity").rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))
        .otherwise(spelled(F.col("identity")))
    )


def in_format_of(value: Column, new: Column) -> Column:
    """The digits of ``new`` in the places of those of ``value``."""
    start = F.struct(F.lit(0).alias("n"), F.lit("").alias("text"))

    def add(done: Column, c: Column) -> Column:
        digit = c.rlike(r"\d")
        text = F.concat(done["text"], F.when(digit, F.substr(new, done["n"] + 1, F.lit(1))).otherwise(c))
        return F.struct((done["n"] + digit.cast("int")).alias("n"), text.alias("text"))

    return F.aggregate(F.split(value, ""), start, add, lambda done: done["text"])


def with_names_replaced(text: Column, names: Column) -> Column:
    """``text`` with each mention of one of the ``names`` (a list of ``value`` and ``new``) replaced."""

    def replaced(word: Column) -> Column:
        # A name may be the beginning of a compound, as in Smith-led.
        start = F.substring_index(word, "-", 1)
        new = lambda value: F.get(F.filter(names, lambda name: name["value"] == value), F.lit(0))["new"]
        return F.coalesce(new(word), F.concat(new(start), F.substr(word, F.length(start) + 1)), word)

    words = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    pieces = F.zip_with(F.split(text, MENTION, -1), words, lambda gap, word: F.concat(gap, F.coalesce(replaced(word), F.lit(""))))
    return F.when(F.size(names) > 0, F.array_join(pieces, "")).otherwise(text)


def distinct_replacements(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``identity`` and ``new`` for each distinct value, no two alike."""
    spark, folder = values.sparkSession, work_dir(values.sparkSession, "surrogates")
    now = values.select("kind", "identity").distinct().withColumn("draws", F.lit(0))
    for k in range(MOST_DRAWS):
        now.withColumn("new", replacement(key)).write.parquet(f"{folder}/{k}")
        now = spark.read.parquet(f"{folder}/{k}")
        real = now.select("kind", F.col("identity").alias("new"), F.lit(True).alias("real")).distinct()
        place = F.row_number().over(Window.partitionBy("kind", "new").orderBy("draws", "identity"))
        again = (F.col("place") > 1) | F.col("real").isNotNull()
        now = now.withColumn("place", place).join(real, ["kind", "new"], "left").withColumn("again", again)
        if now.where("again").isEmpty():
            return now.select("kind", "identity", "new")
        now = now.select("kind", "identity", (F.col("draws") + F.col("again").cast("int")).alias("draws"))
    raise RuntimeError("there are more values of one kind than replacements for them")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced.

    ``docs`` needs ``doc_id`` and ``text``; all columns stay, and texts without
    personal data are unchanged, null and empty ones included.  Equal rows get
    equal results.  An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "personal")
    found = docs.select(F.md5("text").alias("row_key"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"))
    found.where(F.size("found") > 0).groupBy("row_key").agg(F.first("found").alias("found")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found").select("row_key", F.posexplode("found").alias("at", "match"))

    parts = found.select("match").distinct().select("match", F.posexplode(parts_of(F.col("match"))).alias("part", "own")).select("match", "part", "own.*")
    parts = parts.withColumn("identity", identity(F.col("kind"), F.col("value")))
    new = distinct_replacements(parts.where("kind IS NOT NULL"), key)
    text = F.when(F.col("kind").isNull(), F.col("value")).when(F.col("kind").isin("number", "card"), in_format_of(F.col("value"), F.col("new")))
    text = text.when((F.col("kind") == "email") & (F.col("value") == F.upper("value")), F.upper("new")).otherwise(F.col("new"))
    name = F.when(F.col("kind").isin("f", "m", "family"), F.struct((F.col("kind") != "family").alias("given"), "value", "new"))
    whole = parts.join(new, ["kind", "identity"], "left").select("match", F.struct("part", text.alias("text")).alias("own"), name.alias("name"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("own")), lambda x: x["text"]), "")
    whole = whole.groupBy("match").agg(joined.alias("new"), F.collect_list("name").alias("names"))

    each = found.join(whole, "match").groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("at", "new"))).alias("news"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names")
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.md5("text").alias("row_key")).join(each, "row_key", "left")
    between = F.split("row.text", ANY, -1)
    pieces = F.zip_with(between, F.transform("news", lambda x: x["new"]), lambda gap, new: F.concat(with_names_replaced(gap, F.col("names")), F.coalesce(new, F.lit(""))))
    replaced = F.when(F.col("news").isNull(), F.col("row.text")).otherwise(F.array_join(pieces, ""))
    return rows.select(*[(replaced if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
