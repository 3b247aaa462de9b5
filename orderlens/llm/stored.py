"""Intermediate tables that are written and read back, so that Spark knows their size when it plans a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.round_trip import scratch_folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written under the checkpoint folder and read back: a small one is then sent to every task, a large one shuffled."""
    folder = scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def later_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of the documents whose text also stands under a smaller id; a null text counts as empty.

    Without them, each text is there once.  They are far fewer than the documents, so
    leaving them out seldom needs a shuffle of the texts.
    """
    texts = docs.select(F.col(id_column), F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("whole"))
    repeated = texts.groupBy("whole").agg(F.min(id_column).alias("first"), F.max(id_column).alias("last")).where("first < last")
    return stored(texts.join(stored(repeated.select("whole", "first")), "whole").where(F.col(id_column) != F.col("first")).select(id_column).distinct())
