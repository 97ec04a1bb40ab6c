"""Monitor the data quality of incoming readings and the health of the weather service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.dates import epoch_microseconds
from isohyet.functions.measures import any_of, is_missing
from isohyet.operators.frames import join_null_safe, union_by_name
from isohyet.operators.payloads import MIN_ERROR_STATUS, transport_failure
from isohyet.schemas import MEASURES
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import staged
from isohyet.sources.tables import BY_LOAD, Partitioning, Table
from isohyet.streaming.runner import StreamRunner

_NULL_COUNT_COLUMNS = {
    "null_dates": "weather_date",
    "null_locations": "location_id",
    "null_batches": "batch_id",
}
_FAILURE_SPAN = {
    "first_failure_at": "timestamp_ntz",
    "last_failure_at": "timestamp_ntz",
    "failures": "bigint",
}

INGEST_QUALITY = Table(
    "gold",
    "ingest_quality",
    {
        "ingest_date": "date",
        **dict.fromkeys(
            ["row_count", *_NULL_COUNT_COLUMNS, "incomplete_rows"], "bigint"
        ),
        "passed": "boolean",
    },
)
ERROR_RATE = Table(
    "gold",
    "fetch_error_rate",
    {
        **dict.fromkeys(["window_start", "window_end"], "timestamp_ntz"),
        **dict.fromkeys(["requests", "timeouts", "http_errors"], "bigint"),
        "failure_rate": "double",
    },
)
FAILURE_SLOTS = Table(
    "silver",
    "fetch_failure_slots",
    {"country": "string", "slot": "bigint", "location_id": "string", **_FAILURE_SPAN},
    (BY_LOAD,),
)
_BY_START_MONTH = Partitioning(
    "start_month", "date", "trunc(date(first_failure_at), 'month')"
)
OUTAGES = Table(
    "gold",
    "fetch_outages",
    {"country": "string", **_FAILURE_SPAN, "locations": "bigint"},
    (_BY_START_MONTH,),
)


def monitor_quality(
    readings: DataFrame, lakehouse: Lakehouse, runner: StreamRunner
) -> None:
    """Track the bronze not-null checks and the incomplete row count for each ingestion date."""
    totals = readings.groupBy(
        F.col("ingested_at").cast("date").alias("ingest_date")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in _NULL_COUNT_COLUMNS.items()
        ),
        F.count_if(any_of(map(is_missing, MEASURES))).alias("incomplete_rows"),
    )
    check_results = totals.withColumn(
        "passed", sum(map(F.col, _NULL_COUNT_COLUMNS)) == 0
    )
    lakehouse.create(INGEST_QUALITY)
    runner.each_total(
        check_results, lambda df, _: lakehouse.replace(INGEST_QUALITY, df)
    )


def monitor_error_rate(
    responses: DataFrame,
    lakehouse: Lakehouse,
    runner: StreamRunner,
    window: str = "30 minutes",
    slide: str = "10 minutes",
) -> None:
    """Track the request failure rate over sliding windows of fetch time."""
    totals = responses.groupBy(F.window("fetched_at", window, slide)).agg(
        F.count("*").alias("requests"),
        F.count_if(F.isnull("http_status")).alias("timeouts"),
        F.count_if(F.col("http_status") >= MIN_ERROR_STATUS).alias("http_errors"),
    )
    rates = totals.withColumns(
        {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "failure_rate": (F.col("timeouts") + F.col("http_errors"))
            / F.col("requests"),
        }
    )
    lakehouse.create(ERROR_RATE)
    runner.each_total(rates, lambda df, _: lakehouse.replace(ERROR_RATE, df))


def monitor_outages(
    responses: DataFrame,
    locations: DataFrame,
    lakehouse: Lakehouse,
    runner: StreamRunner,
    gap_minutes: int = 10,
) -> None:
    """Track outages per country by sessionizing failures that are at most ``gap_minutes`` apart.

    Failures within one time slot of that length always belong to the same outage, so each micro-batch is
    pre-aggregated into slots before sessionizing. A session window would send all of a country's failures, and the set
    of their locations, through one task. Only outages that overlap or adjoin a micro-batch's slots are recomputed.
    """
    gap_microseconds = gap_minutes * 60 * 1_000_000

    def update_outages(failures: DataFrame, load_id: str) -> None:
        slot = F.floor(epoch_microseconds(F.col("fetched_at")) / gap_microseconds)
        slots = failures.groupBy("location_id", slot.alias("slot")).agg(
            F.min("fetched_at").alias("first_failure_at"),
            F.max("fetched_at").alias("last_failure_at"),
            F.count("*").alias("failures"),
        )
        slots_with_country = slots.join(
            locations.select("location_id", "country"), "location_id", "left"
        )
        _recompute_outages(
            lakehouse,
            lakehouse.write_load(FAILURE_SLOTS, slots_with_country, load_id),
            gap_microseconds,
        )

    lakehouse.create(OUTAGES)
    failed_responses = responses.filter(transport_failure().isNotNull())
    runner.each_delivery(
        failed_responses.select("location_id", "fetched_at"), update_outages
    )


def _recompute_outages(
    lakehouse: Lakehouse, new_slots: DataFrame, gap_microseconds: int
) -> None:
    """Recompute each country's outages over the time range covering its new slots and any outages they may merge with."""
    start = F.col("first_failure_at")
    end = F.col("last_failure_at")
    new_ranges = new_slots.groupBy("country").agg(
        F.min(start).alias("since"), F.max(end).alias("until")
    )
    distance = F.greatest(
        *(
            F.timestamp_diff("MICROSECOND", *pair)
            for pair in ((end, "since"), ("until", start))
        )
    )
    is_within_gap = distance <= gap_microseconds
    time_ranges = (
        join_null_safe(new_ranges, lakehouse.read(OUTAGES), ["country"], "left")
        .groupBy("country")
        .agg(
            F.min(F.least("since", F.when(is_within_gap, start))).alias("since"),
            F.max(F.greatest("until", F.when(is_within_gap, end))).alias("until"),
        )
    )
    with staged(time_ranges, "outage-stretches") as time_ranges:
        bounds = time_ranges.agg(
            F.min("since").cast("string"), F.max("until").cast("string")
        ).first()
        if None in bounds:
            return
        since, until = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        month_filter = F.col(_BY_START_MONTH.column).between(
            F.trunc(since.cast("date"), "month"), until.cast("date")
        )

        def filter_by_range(df: DataFrame, inside: bool) -> DataFrame:
            is_in_range = F.coalesce(
                start.between(F.col("since"), F.col("until")), F.lit(False)
            )
            return (
                join_null_safe(df, time_ranges, ["country"], "left")
                .filter(is_in_range == inside)
                .select(*df.columns)
            )

        slots = filter_by_range(
            lakehouse.read(FAILURE_SLOTS, start.between(since, until)), inside=True
        )
        unaffected_df = filter_by_range(
            lakehouse.read(OUTAGES, month_filter), inside=False
        )
        lakehouse.replace(
            OUTAGES,
            union_by_name(
                [unaffected_df, _sessionize_outages(slots, gap_microseconds)]
            ),
            month_filter,
        )


def _sessionize_outages(slots: DataFrame, gap_microseconds: int) -> DataFrame:
    span_aggs = [
        F.min("first_failure_at").alias("first_failure_at"),
        F.max("last_failure_at").alias("last_failure_at"),
    ]
    country_window = Window.partitionBy("country").orderBy("slot")
    time_since_previous = F.timestamp_diff(
        "MICROSECOND", F.lag("last_failure_at").over(country_window), "first_failure_at"
    )
    outage_ids = (
        slots.groupBy("country", "slot")
        .agg(*span_aggs)
        .withColumn("begins", time_since_previous > gap_microseconds)
        .select(
            "country", "slot", F.count_if("begins").over(country_window).alias("outage")
        )
    )
    return (
        join_null_safe(slots, outage_ids, ["country", "slot"])
        .groupBy("country", "outage")
        .agg(
            *span_aggs,
            F.sum("failures").alias("failures"),
            F.count_distinct("location_id").alias("locations"),
        )
    )
