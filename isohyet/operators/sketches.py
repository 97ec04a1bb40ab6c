"""Approximate aggregations using compact, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import month_start
from isohyet.functions.measures import finite_or_null
from isohyet.operators.silver import has_day_key
from isohyet.schemas import DAY_KEY, REGION, Schema

WARNING_MEASURES = ("temperature_2m_max", "precipitation_sum", "wind_speed_10m_max")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

COVERAGE_SUMMARY: Schema = {
    "ingest_date": "date",
    "row_count": "bigint",
    "locations": "binary",
    "location_days": "binary",
}


def state_quantiles(
    silver: DataFrame,
    measures: Sequence[str] = WARNING_MEASURES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the median and upper quantiles of each measure's finite values per state, within ``rank_error``."""
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_or_null(measure)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(measure),
                list(_QUANTILES.values()),
                math.ceil(1 / rank_error),
            ).alias("cuts"),
        )
        for measure in measures
    ]
    return (
        silver.groupBy(*REGION)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*REGION, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("cuts")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("cuts")
    )


def daily_coverage(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build one coverage summary per ingestion date. At 14 bits, an HLL sketch uses 8 kB with about 0.8% error."""
    return (
        readings.filter(has_day_key() & F.isnotnull("ingested_at"))
        .groupBy(F.col("ingested_at").cast("date").alias("ingest_date"))
        .agg(
            F.count("*").alias("row_count"),
            # Hash the IDs first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("location_id"), precision_bits).alias(
                "locations"
            ),
            F.hll_sketch_agg(F.xxhash64(*DAY_KEY), precision_bits).alias(
                "location_days"
            ),
        )
    )


def coverage_by_month(summaries: DataFrame) -> DataFrame:
    """Estimate distinct locations and location-days per month and overall (``all``) from the daily summaries alone."""
    month = F.substring_index(F.col("ingest_date").cast("string"), "-", 2)
    totals = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("approx_locations"),
        F.hll_sketch_estimate(F.hll_union_agg("location_days")).alias(
            "approx_location_days"
        ),
    ]
    overall = summaries.agg(F.lit("all").alias("period"), *totals)
    return summaries.groupBy(month.alias("period")).agg(*totals).unionByName(overall)


def find_most_refetched(readings: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the heavy-hitter locations in each ingestion month, using one frequent-items sketch per month.

    The result includes every location with at least ``min_share`` of the month's rows, and none with under half that.
    """
    # At most 2 / min_share locations can reach half of min_share. With 40 counters for each of them, the count
    # error stays below a tenth of min_share.
    top_k = math.ceil(2 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("location_id"), F.lit(top_k), F.lit(40 * top_k)
    )
    return (
        readings.filter(F.isnotnull("location_id") & F.isnotnull("ingested_at"))
        .groupBy(month_start(F.col("ingested_at").cast("date")).alias("ingest_month"))
        .agg(F.count("*").alias("month_rows"), frequent_items.alias("frequent"))
        .select(
            "ingest_month",
            "month_rows",
            F.inline("frequent").alias("location_id", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("month_rows"))
        .select("ingest_month", "location_id", "month_rows", "approx_rows")
    )
