from conftest import rows
from pyspark.sql import functions as F

from paystream.functions.components import connected_components
from paystream.functions.written import written


def test_partitions_follow_the_number_of_rows(spark):
    few, many = written(spark.range(0, 10, 1, 8)), written(spark.range(0, 1000, 1, 8), together=300)
    assert few.rdd.getNumPartitions() == 1 and many.rdd.getNumPartitions() == 4
    assert rows(few) == [(i,) for i in range(10)] and rows(many) == [(i,) for i in range(1000)]


def test_small_graphs_need_no_shuffles(spark):
    """Components of a few edges are found without dealing them out over all partitions in each turn."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        edges = spark.range(0, 60, 1, 8).filter("id % 20 <> 19").select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
        found = connected_components(edges)
        assert found.rdd.getNumPartitions() == 1
        assert rows(found, "v", "label") == [(i, i // 20 * 20) for i in range(60)]
    finally:
        spark.conf.set(setting, "true")
