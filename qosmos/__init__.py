"""qosmos: quality-of-service analytics for edge and cloud video pipelines on Spark.

Raw metric samples and telemetry exports become clean per-cluster series, QoS scores,
forecasting windows, forecasts, evaluations and placement decisions. Every operator is a
plain function from DataFrame to DataFrame, so jobs compose with ``DataFrame.transform``
into one lazy plan that Catalyst optimises as a whole.
"""

__version__ = "0.1.0"
