import time

from pyspark.sql import functions as F

from payvigil import session
from payvigil.sources.store import TableStore


def _shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in blocks.mkString(" ").split() if "/shuffle_" in name}


def test_stored_results_leave_no_shuffle_files(spark, tmp_path):
    setting = spark.conf.get(session._DROP_SHUFFLES, None)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).agg(F.count("*").alias("times"))
    before = _shuffle_files(spark)
    kept = session.saved(rows)
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(rows, "rests", partition_by="rest")
    for _ in range(50):  # executors remove the files in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left
    assert sum(r.times for r in kept.collect()) == sum(r.times for r in store.read("rests").collect()) == 1000
    assert spark.conf.get(session._DROP_SHUFFLES, None) == setting
