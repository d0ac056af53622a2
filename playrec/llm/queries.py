"""The corpus operators with their production settings, each over its whole table.

Every function takes the session and the folder that holds the tables
``documents``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playrec.llm import conversation_trie, decontamination, language, line_dedup, mixing, neighbours, packing, phrases, quality, sharding, simhash, surrogates, token_planes
from playrec.llm.tokens import tokenizer_file
from playrec.operators.indexing import dense_index
from playrec.session import work_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def id_remainder(column: str, modulus: int) -> Column:
    """A stable split of rows by the checksum of their id's digits."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(modulus))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with only the first of each group of near-duplicate lines."""
    return line_dedup.dedup_lines(table(spark, sf_dir, "documents"), similarity=0.8)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), max_length=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    found = sharding.kd_shards(table(spark, sf_dir, "documents"), shards=16)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def language_model(docs: DataFrame) -> language.LanguageModel:
    """A model of the languages in ``docs``, learned from three quarters of its rows."""
    return language.train(docs, id_remainder("doc_id", 4) != 2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of each document; a quarter of them is held out from training."""
    docs = table(spark, sf_dir, "documents")
    found = language.predict_languages(docs, language_model(docs))
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is a good one; a third of them is held out from training."""
    docs = table(spark, sf_dir, "documents")
    weights = quality.train(docs, table(spark, sf_dir, "labels"), id_remainder("doc_id", 3) != 1)
    found = quality.score_quality(docs, weights)
    return found.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with made-up values in place of personal data.

    The key comes from the setting ``spark.playrec.surrogateKey``.  Without it
    each run draws a key of its own, and its replacements match no other run's.
    """
    key = spark.conf.get("spark.playrec.surrogateKey", None) or token_hex(16)
    return surrogates.replace_personal_data(table(spark, sf_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that each document quotes."""
    return decontamination.leaked_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read from them where each one lies, with a checksum."""
    folder = work_dir(spark, "token-files")
    manifest = token_planes.write_token_files(table(spark, sf_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return token_planes.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def ranked_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases in each language whose words stand together most beyond chance."""
    return phrases.collocations(table(spark, sf_dir, "documents"), min_count=100, best=2000)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources, which weigh 1, 2 and 3 in turn."""
    docs = table(spark, sf_dir, "documents")
    named = dense_index(docs.select("source").distinct(), [F.col("source").isNull(), F.col("source")], "place")
    mix = mixing.mix_sources(docs, named.select("source", (F.col("place") % 3 + 1).alias("weight")))
    return mixing.taken_words(mix).select("doc_id", "size", "source_size", "target", "taken")


def rebuilt_conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tree of beginnings that conversations share when each starts with up to 8 turns of another.

    Every five conversations start with the first one among them; the checksum
    of a conversation's id gives the number of turns.
    """
    turns = table(spark, sf_dir, "conversations")
    ids = turns.select(F.col("conv_id").cast("long")).distinct()
    heads = ids.select("conv_id", F.expr("conv_id - conv_id % 5").alias("base_id"), id_remainder("conv_id", 9).alias("head"))
    return conversation_trie.conversation_trie(turns, heads)
