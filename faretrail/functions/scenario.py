"""The ride-sharing model: expected economic impact of grouping shareable trips.

For a bucket of ``n`` trips and the mean fare ``m`` of all trips:

    grouped_rides   = n * g
    accepted_impact = grouped_rides * a * (c * m - d)
    rejected_impact = grouped_rides * (1 - a) * p
    total_impact    = accepted_impact + rejected_impact

It is an expected value; nothing is matched, sampled or rounded, and it is
linear in ``n``, so totals over many buckets apply it once to the summed count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RideShareScenario:
    """Rates and prices of one ride-sharing scenario."""

    groupable_share: float = 0.05
    acceptance: float = 0.3
    discount: float = 5.0
    refusal_surcharge: float = 2.0
    cost_reduction: float = 0.6

    def grouped_rides(self, trips: Column) -> Column:
        return trips.cast("double") * F.lit(self.groupable_share)

    def accepted_impact(self, grouped: Column, mean_fare: Column) -> Column:
        return grouped * F.lit(self.acceptance) * (F.lit(self.cost_reduction) * mean_fare - F.lit(self.discount))

    def rejected_impact(self, grouped: Column) -> Column:
        return grouped * F.lit(1 - self.acceptance) * F.lit(self.refusal_surcharge)

    def total_impact(self, trips: Column, mean_fare: Column) -> Column:
        grouped = self.grouped_rides(trips)
        return self.accepted_impact(grouped, mean_fare) + self.rejected_impact(grouped)


# The report's coded scenario groups 30% of shareable trips; the documented
# proposal (and the export) groups 5%.
REPORT_SCENARIO = RideShareScenario(groupable_share=0.3)
EXPORT_SCENARIO = RideShareScenario(groupable_share=0.05)

IMPACT_COLUMNS = ("grouped_rides", "accepted_impact", "rejected_impact", "total_impact")


def impact_columns(
    scenario: RideShareScenario,
    trips: str = "trip_count",
    mean_fare: str = "mean_total_amount",
    names: tuple[str, str, str, str] = IMPACT_COLUMNS,
) -> dict[str, Column]:
    """The four model columns for ``df.withColumns``, from a count and a mean column."""
    grouped = scenario.grouped_rides(F.col(trips))
    accepted = scenario.accepted_impact(grouped, F.col(mean_fare))
    rejected = scenario.rejected_impact(grouped)
    return {
        names[0]: grouped,
        names[1]: accepted,
        names[2]: rejected,
        names[3]: accepted + rejected,
    }
