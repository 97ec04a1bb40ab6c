"""Update silver and gold incrementally, at a cost that scales with the new rows rather than the full history.

Each step recomputes the data a batch affects instead of applying deltas. As a result, superseded versions are fully
replaced, arrival order does not matter, and applying a batch is idempotent.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import month_start
from isohyet.operators import gold
from isohyet.operators.frames import create_local_df, union_by_name
from isohyet.operators.ordering import RANGE_ROWS, task_count
from isohyet.operators.silver import (
    INSERTED,
    KEPT,
    has_day_key,
    merge_actions,
    merge_versions,
    to_silver,
)
from isohyet.plans.concurrency import run_concurrently
from isohyet.plans.layers import (
    CITY_MONTHS,
    publish_daily_state,
    publish_silver,
    exclude_withdrawn,
)
from isohyet.schemas import DAY_KEY, VERSION, to_ddl
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import materialize
from isohyet.sources.tables import (
    BY_CITY,
    BY_LOAD,
    BY_LOCATION,
    BY_MONTH,
    DAILY_STATE,
    SILVER,
    Table,
)

GOLD_TABLES = (DAILY_STATE, BY_CITY)
STALE_DAYS = Table("gold", "stale_days", {"weather_date": "string"}, (BY_LOAD,))


@dataclass(frozen=True)
class TouchedDays:
    """The dates affected by a batch. Filtering on them as literals enables partition pruning and predicate pushdown."""

    dates: Sequence[str]

    @classmethod
    def of(cls, readings: DataFrame) -> "TouchedDays":
        """Collect the distinct dates of the readings. The result is bounded by the date range, not the batch size."""
        days = readings.filter(has_day_key()).select("weather_date").distinct()
        return cls(
            sorted(
                day
                for (day,) in days.select(
                    F.col("weather_date").cast("string")
                ).collect()
            )
        )

    def __bool__(self) -> bool:
        return bool(self.dates)

    @property
    def days(self) -> Column:
        """A predicate matching rows on an affected date."""
        return _is_in_dates("weather_date", self.dates)

    @property
    def months(self) -> Column:
        """A predicate matching monthly partitions that contain an affected date."""
        return _is_in_dates(
            BY_MONTH.column,
            sorted({day.rpartition("-")[0] + "-01" for day in self.dates}),
        )


def _is_in_dates(column: str, dates: Sequence[str]) -> Column:
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{column} IN ({literals})") if dates else F.lit(False)


@dataclass(frozen=True)
class Partitions:
    """A set of partitions of a table partitioned by month and location bucket, at most months * buckets in size."""

    names: Collection[str]

    @staticmethod
    def name() -> Column:
        """Return an expression for a row's partition name."""
        return F.concat_ws(
            "/", F.col(BY_MONTH.column).cast("string"), BY_LOCATION.column
        )

    @classmethod
    def of(cls, lakehouse: Lakehouse, table: Table, df: DataFrame) -> "Partitions":
        """Collect the table partitions that the rows of ``df`` belong to."""
        return cls(
            lakehouse.with_partitions(table, df)
            .agg(F.collect_set(cls.name()))
            .first()[0]
        )

    def __bool__(self) -> bool:
        return bool(self.names)

    @property
    def holds(self) -> Column:
        """A predicate matching rows in these partitions. Requires the partition columns."""
        months = sorted({name.partition("/")[0] for name in self.names})
        return _is_in_dates(BY_MONTH.column, months) & self.name().isin(*self.names)

    def rewrite(
        self,
        lakehouse: Lakehouse,
        table: Table,
        incoming: DataFrame,
        merge: Callable[..., DataFrame],
    ) -> None:
        """Overwrite only these partitions with the result of merging their existing and incoming rows."""
        if self:
            matching = (
                lakehouse.with_partitions(table, incoming)
                .filter(self.holds)
                .select(*incoming.columns)
            )
            lakehouse.replace_partitions(
                table, merge(lakehouse.read(table, self.holds), matching)
            )


@dataclass(frozen=True)
class SilverChanges:
    """Summary of a planned merge: the dates and partitions that change, and the counts of new and refetched keys."""

    touched: TouchedDays
    partitions: Partitions
    new_days: int
    refetched_days: int

    @classmethod
    def of(
        cls,
        lakehouse: Lakehouse,
        readings: DataFrame,
        table: Table = SILVER,
        version: Sequence[str] = VERSION,
    ) -> "SilverChanges":
        """Compare the batch's keys and versions with the table's existing rows for the same dates."""
        return cls.from_actions(
            lakehouse, _plan_merge_actions(lakehouse, readings, table, version), table
        )

    @classmethod
    def from_actions(
        cls, lakehouse: Lakehouse, actions: DataFrame, table: Table = SILVER
    ) -> "SilverChanges":
        """Summarize the output of ``merge_actions``."""
        action = F.col("merge_action")
        summary = lakehouse.with_partitions(table, actions).agg(
            F.collect_set(F.when(action != KEPT, F.col("weather_date").cast("string"))),
            F.collect_set(F.when(action != KEPT, Partitions.name())),
            F.count_if(action == INSERTED),
            F.count_if(action != INSERTED),
        )
        dates, partitions, *counts = summary.first()
        return cls(TouchedDays(sorted(dates)), Partitions(partitions), *counts)


def _plan_merge_actions(
    lakehouse: Lakehouse, readings: DataFrame, table: Table, version: Sequence[str]
) -> DataFrame:
    lakehouse.create(table)
    incoming_days = TouchedDays.of(readings)
    existing = lakehouse.read(table, incoming_days.months & incoming_days.days)
    return merge_actions(existing, exclude_withdrawn(lakehouse, readings), version)


def initialize_from_history(
    lakehouse: Lakehouse, history: DataFrame, marts: Sequence[Table] = GOLD_TABLES
) -> None:
    """Rebuild silver and the given gold tables from historical readings, as a baseline for incremental updates."""
    publish_silver(lakehouse, history)
    build_fns = {DAILY_STATE.name: publish_daily_state, BY_CITY.name: refresh_by_city}
    run_concurrently(
        lakehouse.spark, *(partial(build_fns[table.name], lakehouse) for table in marts)
    )


def apply_readings(
    lakehouse: Lakehouse,
    readings: DataFrame,
    marts: Sequence[Table] = GOLD_TABLES,
    changes: SilverChanges | None = None,
) -> None:
    """Apply the readings to silver and the given gold tables, producing the same result as a full rebuild.

    The affected dates are first recorded in ``STALE_DAYS`` and cleared once gold is refreshed. An outdated or replayed
    batch therefore writes nothing, unless an earlier one was interrupted between the silver and gold updates.
    """
    changes = changes or SilverChanges.of(lakehouse, readings)
    stale_days = mark_stale_days(lakehouse, changes.touched)
    upsert_silver(lakehouse, readings, changes)
    refresh_gold(lakehouse, stale_days, marts)


def mark_stale_days(lakehouse: Lakehouse, days: TouchedDays) -> TouchedDays:
    """Record the dates whose silver rows are about to change, and return all dates awaiting a gold refresh."""
    marked = (
        {day for (day,) in lakehouse.read(STALE_DAYS).collect()}
        if lakehouse.has_rows(STALE_DAYS)
        else set()
    )
    if unmarked := set(days.dates) - marked:
        df = create_local_df(
            lakehouse.spark, ((day,) for day in unmarked), to_ddl(STALE_DAYS.columns)
        )
        lakehouse.write_load(STALE_DAYS, df.coalesce(1), f"after-{len(marked)}-days")
    return TouchedDays(sorted(marked | unmarked))


def refresh_gold(
    lakehouse: Lakehouse, stale_days: TouchedDays, marts: Sequence[Table] = GOLD_TABLES
) -> None:
    """Recompute the given gold tables for the dates returned by ``mark_stale_days``, then clear ``STALE_DAYS``."""
    if not stale_days:
        return
    refresh_fns = {
        DAILY_STATE.name: lambda: refresh_daily_state(
            lakehouse, lakehouse.read(SILVER, stale_days.months), stale_days
        ),
        BY_CITY.name: lambda: refresh_by_city(lakehouse, stale_days),
    }
    run_concurrently(lakehouse.spark, *(refresh_fns[table.name] for table in marts))
    lakehouse.clear(STALE_DAYS)


def upsert_silver(
    lakehouse: Lakehouse,
    readings: DataFrame,
    changes: SilverChanges,
    table: Table = SILVER,
    version: Sequence[str] = VERSION,
) -> None:
    """Insert new keys and update existing ones with strictly newer versions, rewriting only partitions that change."""
    if not changes.partitions:
        return
    partition_filter = changes.partitions.holds
    incoming = lakehouse.with_partitions(
        table, exclude_withdrawn(lakehouse, readings).filter(changes.touched.days)
    )
    existing = lakehouse.read_stored(table, partition_filter)
    merged = merge_versions(
        existing, incoming.filter(partition_filter), version, table.partition_columns
    )
    lakehouse.replace_partitions(table, merged, grouped=True)


def merge_into_silver(
    lakehouse: Lakehouse, readings: DataFrame, task_rows: int = RANGE_ROWS
) -> DataFrame:
    """Upsert the readings and return the full silver table with each row's ``merge_action``.

    Only partitions with inserted or updated rows are rewritten, so a repeated merge writes nothing. Gold is refreshed
    by the next ``apply_readings``. Rewritten rows are joined to their actions in tasks of about ``task_rows`` rows.
    """
    actions = _plan_merge_actions(lakehouse, readings, SILVER, VERSION)
    actions = materialize(
        actions.filter(F.col("merge_action") != KEPT), "merge-actions"
    )
    changes = SilverChanges.from_actions(lakehouse, actions)
    if any(map(lakehouse.exists, GOLD_TABLES)):
        mark_stale_days(lakehouse, changes.touched)
    upsert_silver(lakehouse, readings, changes)
    partition_filter = changes.partitions.holds
    rewritten = lakehouse.read(SILVER, partition_filter)
    num_tasks = task_count(lakehouse.spark, rewritten.count(), task_rows)
    rewritten, actions = (
        df.repartition(num_tasks, *DAY_KEY) for df in (rewritten, actions)
    )
    with_actions = rewritten.join(actions.hint("merge"), list(DAY_KEY), "left")
    return union_by_name(
        [lakehouse.read(SILVER, ~partition_filter), with_actions]
    ).fillna(KEPT, ["merge_action"])


def refresh_by_city(lakehouse: Lakehouse, touched: TouchedDays | None = None) -> None:
    """Recompute the city totals for the affected months and merge them with those of all other months.

    All months are recomputed if none are specified, or if a full rebuild has discarded the totals.
    """
    months = touched.months if touched and lakehouse.has_rows(CITY_MONTHS) else None
    lakehouse.replace(
        CITY_MONTHS,
        gold.aggregate_city_totals(
            lakehouse.read(SILVER, months), month_start("weather_date")
        ),
        months,
    )
    lakehouse.replace(
        BY_CITY, gold.summarize_by_city_from_totals(lakehouse.read(CITY_MONTHS))
    )


def refresh_daily_state(
    lakehouse: Lakehouse, silver: DataFrame, touched: TouchedDays
) -> None:
    """Recompute the affected dates from ``silver``, preserving the other dates in the same months."""
    lakehouse.create(DAILY_STATE)
    unchanged = lakehouse.read(DAILY_STATE, touched.months & ~touched.days)
    lakehouse.replace(
        DAILY_STATE,
        unchanged.unionByName(gold.daily_state(silver.filter(touched.days))),
        touched.months,
    )


def preview_restatements(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the daily state metrics that loading the readings would change. Only affected dates are computed."""
    affected = history.filter(TouchedDays.of(readings).days)
    before = to_silver(affected)
    after = merge_versions(affected, readings)
    return gold.find_restatements(gold.daily_state(before), gold.daily_state(after))
