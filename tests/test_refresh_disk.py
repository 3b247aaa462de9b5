"""The rebuild does not keep the shuffle files of reports that are done."""

import time

from orderlens.plans.refresh import shuffle_files_released


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


def test_shuffle_files_go_when_a_query_ends(spark, tmp_path):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    outside = spark.conf.get(setting)
    before = shuffle_files(spark)
    with shuffle_files_released(spark):
        table = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
        table.write.parquet(str(tmp_path / "t"))
        until = time.time() + 20
        while shuffle_files(spark) - before and time.time() < until:
            time.sleep(0.2)
        assert not shuffle_files(spark) - before
    assert spark.conf.get(setting) == outside
    assert spark.read.parquet(str(tmp_path / "t")).count() == 7
