"""Column expressions: time keys, exact money sums and the ride-sharing model."""

from faretrail.functions.money import money_mean, money_sum
from faretrail.functions.scenario import (
    EXPORT_SCENARIO,
    REPORT_SCENARIO,
    RideShareScenario,
    impact_columns,
)
from faretrail.functions.timekeys import (
    bucket_label,
    floor_bucket,
    nearest_bucket_id,
    pickup_date,
    pickup_hour,
    pickup_year,
)

__all__ = [
    "EXPORT_SCENARIO",
    "REPORT_SCENARIO",
    "RideShareScenario",
    "bucket_label",
    "floor_bucket",
    "impact_columns",
    "money_mean",
    "money_sum",
    "nearest_bucket_id",
    "pickup_date",
    "pickup_hour",
    "pickup_year",
]
