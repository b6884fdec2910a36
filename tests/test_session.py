import re
import time

from riskloom.session import FREE_SHUFFLES, materialize


def shuffles_on_disk(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
    return set(re.findall(r"/shuffle_(\d+)_", files))


def test_a_written_table_leaves_no_shuffle_files(spark):
    before, setting = shuffles_on_disk(spark), spark.conf.get(FREE_SHUFFLES)
    table = spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count()
    written = materialize(table, "counts")
    deadline = time.time() + 10
    while (left := shuffles_on_disk(spark) - before) and time.time() < deadline:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert written.count() == table.count() == 100
