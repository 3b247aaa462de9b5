"""The text operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns one row per document, vector
match or piece of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    alignment,
    disclosure,
    language,
    lexicon,
    neighbours,
    packing,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from orderlens.llm import line_quality as lines
from orderlens.llm.text import count_kind, spans_text

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures of each document and whether the line-frequency rules keep it."""
    scored = lines.line_quality(read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate component of each document."""
    found = simhash.simhash_components(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def lexicon_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document encoded through the lexicon and decoded again: token count and hashes of ids and text."""
    path = vocabulary(BYTE_VOCABULARY, tokenizer_dir)
    encoded = lexicon.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), path).select("doc_id", "ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(lexicon.decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, vocabulary(BYTE_VOCABULARY, tokenizer_dir))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    packed = packing.pack(checked)
    return packed.select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "sequence_id",
        F.col("offset").cast("bigint").alias("offset"),
    )


def prefix_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 4096 tokens."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), vocabulary(PIECE_MODEL, tokenizer_dir)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def fold(key: str, folds: int):
    """Stable fold of a row by its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; every fifth is held out from learning."""
    docs = read(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(fold("doc_id", 5) != 0).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), language.language_of(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; every third is held out from learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _span_digests(kinds: tuple[str, ...], known: str) -> list:
    """Count of each kind, a hash of the known spans and the text of all spans."""
    return [
        *(count_kind(F.col(known), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans_text(F.col(known)), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms of each document, as counts and spans."""
    found = disclosure.sanitise(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_digests(disclosure.KINDS, "personal"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document, as counts and spans."""
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_digests(secret_scan.KINDS[:3], "known_spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one, among all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common their links are."""
    paths = (vocabulary(name, tokenizer_dir) for name in (BYTE_VOCABULARY, PIECE_MODEL))
    found = alignment.align_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), *paths)
    groups = F.col("aligned.groups")
    return found.select(
        "doc_id",
        *(F.col(f"aligned.{c}").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
    )
