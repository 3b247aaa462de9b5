"""Distributed ranking against plain windows; approximate reports against exact counts."""

import os
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.functions.ranking import ntile_of_position, with_global_positions, with_value_ranks


def test_global_ranks_match_single_partition_window(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        # many ties, one heavily repeated value and a few NULLs
        v = None if i % 97 == 0 else (Decimal("0.00") if i % 3 == 0 else Decimal(rng.randint(-50, 50)).scaleb(-1))
        rows.append((f"n{i % 700}", f"c{i % 5}", v))
    df = spark.createDataFrame(rows, "name string, country string, v decimal(10,2)").dropDuplicates(["name", "country"])
    df = df.repartition(7)
    order = [F.col("v").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("country").asc_nulls_first()]
    ours = with_value_ranks(with_global_positions(df, order), "v").select(
        "name", "country", "_pos", "_rank_asc", "_rank_desc", ntile_of_position(F.col("_pos"), F.col("_n"), 4).alias("q")
    )
    w_all = Window.orderBy(*order)
    plain = df.select(
        "name",
        "country",
        F.row_number().over(w_all).alias("pos"),
        F.rank().over(Window.orderBy(F.col("v").asc_nulls_first())).alias("ra"),
        F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("rd"),
        F.ntile(4).over(w_all).alias("nt"),
    )
    joined = ours.join(plain, ["name", "country"])
    assert joined.count() == df.count()
    bad = joined.where(
        (F.col("_pos") != F.col("pos")) | (F.col("_rank_asc") != F.col("ra")) | (F.col("_rank_desc") != F.col("rd")) | (F.col("q") != F.col("nt"))
    )
    assert bad.count() == 0


def test_ntile_single_row(spark):
    df = spark.createDataFrame([(1, 1)], "pos long, n long")
    assert df.select(ntile_of_position(F.col("pos"), F.col("n"), 4)).collect()[0][0] == 1
