import time

from pyspark.sql import functions as F

from casecost.sources.workspace import computed_once


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        names = str(disk.getAllFiles().mkString(" ")).split()
        return {n for n in names if "/shuffle_" in n}

    before = shuffle_files()
    sizes = spark.range(1000).groupBy((F.col("id") % 100).alias("rest")).count()
    stored = computed_once(sizes)
    deadline = time.monotonic() + 20
    while (left := shuffle_files() - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert stored.count() == sizes.count() == 100
