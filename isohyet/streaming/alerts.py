"""Heavy-rain alerts, which are withdrawn when a revised reading no longer meets the threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.measures import HEAVY_RAIN_MM, finite_or_null
from isohyet.operators.frames import union_by_name
from isohyet.operators.ordering import first_rows
from isohyet.operators.silver import has_day_key
from isohyet.plans.incremental import Partitions, TouchedDays
from isohyet.schemas import DAY_KEY, READING_KEY, VERSION_SCHEMA, VERSION
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import staged
from isohyet.sources.tables import BY_LOAD, BY_LOCATION, BY_MONTH, Table
from isohyet.streaming.runner import StreamRunner

_KEY_SCHEMA = {"weather_date": "date", "location_id": "string"}
_RAIN_SCHEMA = {
    "first_reported_at": "timestamp_ntz",
    "peak_mm": "double",
    "current_mm": "double",
}
_ALERT_SCHEMA = {**_KEY_SCHEMA, "alert_status": "string", **_RAIN_SCHEMA}

# Track dry days too: a heavy-rain reading may arrive out of order, after the newer version that corrects it.
RAIN_STATE = Table(
    "silver",
    "heavy_rain_state",
    {**_KEY_SCHEMA, **VERSION_SCHEMA, **_RAIN_SCHEMA},
    (BY_MONTH, BY_LOCATION),
)
ALERT_FEED = Table(
    "gold",
    "heavy_rain_alert_feed",
    {**_ALERT_SCHEMA, "published_in": "string"},
    (BY_LOAD,),
)


def heavy_rain_alerts(
    readings: DataFrame,
    lakehouse: Lakehouse,
    runner: StreamRunner,
    threshold_mm: float = HEAVY_RAIN_MM,
) -> None:
    """Publish new and changed alerts to the feed after each micro-batch. Missing values never trigger an alert."""

    def publish_alerts(batch_df: DataFrame, load_id: str) -> None:
        with staged(
            _merged(_compute_rain_states(batch_df, threshold_mm)), "rain-states"
        ) as updates_df:
            affected = TouchedDays.of(updates_df)
            existing_df = lakehouse.read(RAIN_STATE, affected.months & affected.days)
            changed_partitions = Partitions.of(
                lakehouse,
                RAIN_STATE,
                _merged(existing_df, updates_df).subtract(existing_df),
            )
            changed_partitions.rewrite(lakehouse, RAIN_STATE, updates_df, _merged)

        status = F.when(F.col("current_mm") >= threshold_mm, "standing").otherwise(
            "withdrawn"
        )
        alert_states = lakehouse.read(
            RAIN_STATE, affected.months & affected.days & F.isnotnull("peak_mm")
        )
        alerts = alert_states.withColumn("alert_status", status).select(*_ALERT_SCHEMA)
        # Diff against the feed, not the pre-merge state, so a replayed micro-batch publishes the same alerts.
        published = current_alerts(
            lakehouse, affected.days & (F.col(BY_LOAD.column) != load_id)
        )
        lakehouse.write_load(
            ALERT_FEED,
            alerts.subtract(published).withColumn("published_in", F.lit(load_id)),
            load_id,
        )

    lakehouse.create(RAIN_STATE, ALERT_FEED)
    runner.each_delivery(
        readings.filter(has_day_key()).select(*READING_KEY, "precipitation_sum"),
        publish_alerts,
    )


def current_alerts(lakehouse: Lakehouse, where: Column | None = None) -> DataFrame:
    """Return the latest alert feed entry for each location and day."""
    return first_rows(
        lakehouse.read(ALERT_FEED, where), DAY_KEY, [F.desc("published_in")]
    ).select(*_ALERT_SCHEMA)


def _compute_rain_states(readings: DataFrame, threshold_mm: float) -> DataFrame:
    precipitation_mm = finite_or_null("precipitation_sum")
    is_heavy_rain = precipitation_mm >= threshold_mm
    return readings.select(
        *READING_KEY,
        F.when(is_heavy_rain, F.col("ingested_at")).alias("first_reported_at"),
        F.when(is_heavy_rain, precipitation_mm).alias("peak_mm"),
        precipitation_mm.alias("current_mm"),
    )


def _merged(*states: DataFrame) -> DataFrame:
    return (
        union_by_name(states)
        .groupBy(*DAY_KEY)
        .agg(
            F.max(F.struct(*VERSION, "current_mm")).alias("newest"),
            F.min("first_reported_at").alias("first_reported_at"),
            F.max("peak_mm").alias("peak_mm"),
        )
        .select("*", "newest.*")
        .select(*RAIN_STATE.columns)
    )
