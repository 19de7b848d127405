"""Learned forecasters against repeating the last value, on the held-out windows of the load series."""

import pytest
from pyspark.sql import functions as F

from qosmos.operators.forecast import forecast_naive
from qosmos.plans import load
from qosmos.sources.tables import read_table
from tests.conftest import data_dir

LEARNED = {
    "linear": load.forecast_linear, "nlinear": load.forecast_nlinear, "dlinear": load.forecast_dlinear, "autoreg": load.forecast_autoreg,
    "gbt": load.forecast_gbt, "forest": load.forecast_forest, "regression": load.forecast_regression,
}


@pytest.fixture(scope="module")
def naive(spark):
    """Errors need equal windows, so the naive forecast is made for each horizon that a forecaster has."""
    series = read_table(spark, data_dir(), "load_series")
    return lambda horizon: forecast_naive(series, pred_len=horizon).select("series_id", "start", "step", F.col("yhat").alias("last"))


def test_seasonal_forecasts_beat_the_last_value(spark):
    series = read_table(spark, data_dir(), "load_series")
    last = forecast_naive(series, seq_len=36).select("series_id", "start", "step", F.col("yhat").alias("last"))
    error = lambda c: F.avg((F.col(c) - F.col("y")) * (F.col(c) - F.col("y")))
    both = load.forecast_seasonal_autoreg(spark, data_dir()).join(last, ["series_id", "start", "step"])
    scores = both.groupBy("series_id").agg(error("yhat").alias("own"), error("last").alias("naive"), F.count_distinct("start").alias("windows")).where("windows >= 40").collect()
    assert scores
    assert all(r["own"] < r["naive"] for r in scores), scores


@pytest.mark.parametrize("name", sorted(LEARNED))
def test_learned_forecasts_beat_the_last_value(spark, naive, name):
    found = LEARNED[name](spark, data_dir()).select("series_id", "start", "step", "y", "yhat").persist()
    horizon = found.agg(F.max("step")).first()[0]
    both = found.join(naive(horizon), ["series_id", "start", "step"])
    error = lambda c: F.avg((F.col(c) - F.col("y")) * (F.col(c) - F.col("y")))
    # A test split of a fifth with this many windows has over a hundred windows to learn from.
    scores = both.groupBy("series_id").agg(error("yhat").alias("own"), error("last").alias("naive"), F.count_distinct("start").alias("windows")).where("windows >= 40").collect()
    found.unpersist()
    assert scores
    assert all(r["own"] < r["naive"] for r in scores), scores
