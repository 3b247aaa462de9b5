"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on every document its predecessor
kept, and returns the documents it keeps with the columns of ``documents``; the last
one returns token sequences.  Every result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import disclosure, language, line_quality, packing, queries, simhash
from orderlens.plans.round_trip import scratch_folder

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def _boxed(docs: DataFrame) -> DataFrame:
    """What the operators read, and all other columns in one, so that no name clashes with a result."""
    return docs.select("doc_id", "text", "source", F.struct(*(c for c in docs.columns if c != "text")).alias("_row"))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the boxed rows ``changed``, ``clean_text`` as text and the length that goes with it."""
    updated = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        updated["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(updated.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines; drop documents that fail the base rules or keep too little."""
    return _with_text(docs, line_quality.line_quality(_boxed(docs)).where("kept"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or of uncertain language; only the former if no document has a language to learn."""
    model = language.fit_language_model(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.language_of(F.col("text"), model))
    certain = (F.col("_found.lang") != language.UNDETERMINED) & (F.col("_found.score") >= MIN_LANGUAGE_SCORE)
    return found.where(certain).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and the terms that reveal whose it is."""
    return _with_text(docs, disclosure.sanitise(_boxed(docs)))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed into sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, queries.vocabulary(queries.BYTE_VOCABULARY)))


STAGES = [
    ("quality_rules", quality),
    ("language_id", known_language),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``, each written under the checkpoint folder."""
    docs = queries.read(spark, data_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
