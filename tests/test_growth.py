"""Sorts of metric samples."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from qosmos.operators import metrics


@pytest.mark.parametrize("job", [metrics.metric_align, metrics.metric_rate])
def test_samples_are_sorted_without_their_labels(spark, job):
    samples = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1), "a_total", {"cluster": "c"}, 1.0)], "ts timestamp, name string, labels map<string,string>, value double")
    plan = job(samples)._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"Window \[.*", plan)
    assert windows and not any("labels" in w or "_lk" in w for w in windows)


@pytest.mark.parametrize("job", [metrics.metric_align, metrics.metric_rate])
def test_labels_keep_their_order(spark, job):
    samples = spark.sql("SELECT timestamp'2026-03-02 01:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) AS ts, 'a_total' AS name, map('z', '1', 'a', '2') AS labels, 1D AS value FROM range(5, 7)")
    got = job(samples).select(F.map_keys("labels").alias("keys")).collect()
    assert got and all(r["keys"] == ["z", "a"] for r in got)


@pytest.mark.parametrize("job", [metrics.metric_align, metrics.metric_rate])
def test_labels_are_grouped_before_anything_is_sorted(spark, job):
    samples = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1), "a_total", {"cluster": "c"}, 1.0)], "ts timestamp, name string, labels map<string,string>, value double")
    plan = job(samples)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[[^\n]*min\(_entries[\s\S]*Filter [^\n]*_samples[\s\S]*Aggregate \[", plan)


@pytest.mark.parametrize("job", [metrics.metric_align, metrics.metric_rate, lambda s: metrics.metric_pivot(metrics.metric_align(s), ["a_total"])])
def test_samples_are_dealt_out_before_they_are_grouped(spark, job):
    samples = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1), "a_total", {"cluster": "c"}, 1.0)], "ts timestamp, name string, labels map<string,string>, value double")
    plan = job(samples)._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.findall(r"Aggregate \[_s1#\w+, _s2#\w+, ts#\w+\].*\n(.*(?:\n.*)?)", plan)
    assert grouped and all("RebalancePartitions" in below for below in grouped)


def test_repeated_samples_count_once_after_dealing(spark):
    samples = spark.sql("SELECT timestamp'2026-03-02 01:00:00' AS ts, 'a_total' AS name, map('cluster', 'c') AS labels, IF(id % 2 = 0, 1D, 2D) AS value FROM range(0, 1000, 1, 7)")
    assert [r["value"] for r in metrics.clean_samples(samples).collect()] == [2.0]
