"""Column expressions: null handling, QoS scoring, calendar features, ordering keys."""

from qosmos.functions.scalar import (
    calendar_fields,
    calendar_scaled,
    clip,
    minmax_normalize,
    nan_to_null,
    qos_score,
    telemetry_order,
    telemetry_order_struct,
)

__all__ = [
    "calendar_fields",
    "calendar_scaled",
    "clip",
    "minmax_normalize",
    "nan_to_null",
    "qos_score",
    "telemetry_order",
    "telemetry_order_struct",
]
