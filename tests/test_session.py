from tickwise.session import RECOMMENDED_CONF, shared_dir, spread


def test_spread_only_touches_inputs_with_too_few_partitions(spark):
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == slots
    wide = spark.range(1000).repartition(slots * 2)
    assert spread(wide) is wide


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark)
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
