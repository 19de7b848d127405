"""How windows for training are dealt."""

from qosmos.operators import forecast


def test_training_windows_are_dealt_over_all_cores(spark):
    windows = spark.createDataFrame([("s", i) for i in range(100)], "series_id string, start long").coalesce(1)
    assert forecast.spread_windows(windows, 1_000).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert forecast.spread_windows(windows, 80_000_000).rdd.getNumPartitions() == 20
