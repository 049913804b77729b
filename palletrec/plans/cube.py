"""Roll-ups of the legacy-based reconciliation from stored summaries.

Every location and week keeps exact counts and sums, and two sketches: one of its bill keys,
one of its differences. Summaries merge, so any roll-up reads these few rows instead of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletrec.operators.weekly import week_start
from palletrec.plans.store import Store

# Distinct counts are then off by 0.8 % at one standard deviation.
DISTINCT_BITS = 14
# Ranks of quantiles are then off by about 0.4 % of the rows.
QUANTILE_SIZE = 800
SUMMARIES = "difference_summaries"
LEVELS = ["location_week", "location", "week", "all"]


def difference_summaries(report: DataFrame) -> DataFrame:
    """One mergeable summary per legacy location and week of the report, NULL a value of its own."""
    gap = F.abs("qty_difference")
    week = week_start(F.col("ship_date_legacy")).alias("week_start")
    return report.groupBy("ship_location_legacy", week).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("match") == "N").alias("differing"),
        F.coalesce(F.sum(gap), F.lit(0.0)).alias("abs_difference"),
        F.hll_sketch_agg("bill_of_lading_legacy", DISTINCT_BITS).alias("bills"),
        F.kll_sketch_agg_double(gap, QUANTILE_SIZE).alias("gaps"),
    )


def roll_up(summaries: DataFrame) -> DataFrame:
    """The summaries merged by location and week, by either, and overall."""
    place, week = F.col("ship_location_legacy"), F.col("week_start")
    merged = summaries.groupingSets([[place, week], [place], [week], []], place, week).agg(
        F.grouping_id().alias("left_out"),
        F.sum("rows").alias("rows"),
        F.sum("differing").alias("differing"),
        F.sum("abs_difference").alias("abs_difference"),
        F.hll_sketch_estimate(F.hll_union_agg("bills")).alias("distinct_bills"),
        F.kll_merge_agg_double("gaps").alias("gaps"),
    )
    level = F.array(*map(F.lit, LEVELS))[F.col("left_out").cast("int")]

    def quantile(share: float) -> F.Column:
        return F.kll_sketch_get_quantile_double("gaps", F.lit(share)).alias(f"p{share * 100:.0f}")

    return merged.select(
        level.alias("level"), "ship_location_legacy", "week_start", "rows", "differing",
        "abs_difference", "distinct_bills", quantile(0.5), quantile(0.9))


def difference_cube(report: DataFrame, store: Store) -> DataFrame:
    """Stores the summaries of a report and returns their roll-ups."""
    return roll_up(store.write(difference_summaries(report), SUMMARIES))
