"""Tests for task size, shuffle volume and storage footprint. All rows are synthetic."""

import gzip
import re
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isohyet import schemas, session
from isohyet.operators import audits, gold
from isohyet.operators.ordering import first_rows, reduce_by_range, split_hot_keys
from isohyet.operators.packing import with_packed_measures
from isohyet.operators.silver import merge_actions
from isohyet.plans import compaction, incremental, layers, maintenance
from isohyet.plans.ingest import Ingest
from isohyet.queries.index import all_queries
from isohyet.sources import landing
from isohyet.sources.datasets import Dataset
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.service import RecordedResponses
from isohyet.sources.tables import SILVER
from isohyet.streaming.readings import DEDUPLICATED_READINGS, drop_redelivered
from tests import builders
from tests.builders import INF, NAN, day, make_reading, readings
from tests.comparison import assert_same_rows


def get_shuffle_partitionings(df) -> list[str]:
    return re.findall(
        r"- Exchange (\w+)", df._jdf.queryExecution().executedPlan().toString()
    )


@contextmanager
def writes_to(table):
    """Capture the physical plan of each write to the given table."""
    plans, original_lay_out = [], Lakehouse.lay_out

    def capture_plan(lakehouse, target, *args, **kwargs):
        df = original_lay_out(lakehouse, target, *args, **kwargs)
        if target == table:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Lakehouse, "lay_out", capture_plan)
        yield plans


def make_dataset(spark, data_dir, *rows) -> Dataset:
    pq.write_table(
        builders.make_arrow_table(rows, schemas.BRONZE),
        data_dir / "weather_readings.parquet",
    )
    return Dataset(spark, str(data_dir))


def test_silver_build_shuffles_once_and_writes_sorted_rows(lakehouse):
    rows = [
        make_reading(on=on, fetched=fetched) for on in (3, 1, 2) for fetched in (5, 6)
    ]
    with writes_to(SILVER) as plans:
        assert_same_rows(
            layers.publish_silver(lakehouse, readings(*rows)),
            builders.make_silver_df(*rows),
        )
    assert [plan.count("- Exchange ") for plan in plans] == [1]
    (parquet_file,) = map(
        pq.ParquetFile, Path(lakehouse.folder(SILVER)).rglob("*.parquet")
    )
    assert parquet_file.read()["weather_date"].to_pylist() == [day(1), day(2), day(3)]
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_packed_measures_round_trip_losslessly(spark):
    values = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        0.1,
        -12.3,
        0.1 + 0.2,
        1.25,
        3276.7,
        3276.8,
        -3276.8,
        1e308,
        5e-324,
    ]
    rows = [
        make_reading(on=on, **dict(zip(schemas.MEASURES, (values * 2)[on:])))
        for on in range(len(values))
    ]
    shuffled_df = with_packed_measures(
        readings(*rows), lambda packed_df: packed_df.repartition(3)
    )
    actual = shuffled_df.orderBy("weather_date").select(*schemas.MEASURES).collect()
    assert repr(list(map(list, actual))) == repr(
        [[row[name] for name in schemas.MEASURES] for row in rows]
    )


def test_range_partitions_stay_bounded_with_hot_key(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") < 20_000, F.col("id")).alias("key"), "id"
    )
    assert [
        split_df.count() for split_df in split_hot_keys(df, ["key"], 30_000, 100)
    ] == [20_000, 10_000]
    deduplicated_df = reduce_by_range(
        df, ["key"], partial(first_rows, keys=["key"], order=["id"]), range_rows=1_000
    )
    partitions = (
        deduplicated_df.groupBy(F.spark_partition_id())
        .agg(F.collect_list("id").alias("ids"))
        .collect()
    )
    assert sorted(
        row_id for partition in partitions for row_id in partition.ids
    ) == list(range(20_001))
    assert max(len(partition.ids) for partition in partitions) <= 1_000


def test_stream_deduplication_appends_with_one_shuffle(spark, workspace, tmp_path):
    rows = [
        make_reading(),
        make_reading(fetched=1),
        make_reading(None, None, ingested_at=None),
    ]
    stream = make_dataset(spark.newSession(), tmp_path, *rows, *rows).stream(
        "weather_readings"
    )
    with writes_to(DEDUPLICATED_READINGS) as plans:
        drop_redelivered(stream, workspace.lakehouse, workspace.runner)
    assert [plan.count("- Exchange ") for plan in plans] == [1]
    assert_same_rows(workspace.lakehouse.read(DEDUPLICATED_READINGS), readings(*rows))


def test_partition_count_scales_with_table_size(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", "1")
    new_session.range(2_000_000, numPartitions=1).select(F.rand(1)).write.parquet(
        str(tmp_path / "weather_readings.parquet")
    )
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    history_df = Dataset(new_session, str(tmp_path)).readings()
    assert history_df.rdd.getNumPartitions() == 4
    session.size_tasks(new_session, 0)
    assert (
        new_session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        == "3"
    )


def test_compressed_batches_can_be_read_archived_and_restored(
    spark, workspace, tmp_path
):
    source = RecordedResponses(
        builders.responses(
            builders.make_response(
                response_body=builders.make_response_body(range(1, 32))
            )
        )
    )
    ingest = Ingest(
        source,
        builders.locations(builders.location()),
        workspace.landing_folder,
        compress=True,
    )
    ingest.run(builders.runs(builders.run()))
    (part_file,) = Path(workspace.landing_folder).rglob("part-*")
    decompressed = gzip.decompress(part_file.read_bytes())
    assert 10 * part_file.stat().st_size < len(decompressed)

    archive = replace(workspace.archive, piece_bytes=100)
    archive.store(spark, workspace.landing_folder)
    archive.restore(spark, str(tmp_path))
    assert_same_rows(
        archive.inventory(spark).select("line_count", "byte_count"),
        [(31, len(decompressed))],
    )
    assert_same_rows(
        landing.read_lines(spark, str(tmp_path)).select("line_text"),
        zip(decompressed.decode().splitlines()),
    )


@pytest.mark.parametrize(
    "copies, shuffled_by", [(2, "stretch"), (10_001, "location_id")]
)
def test_retention_shuffles_by_month_unless_skewed_by_duplicates(
    lakehouse, copies, shuffled_by
):
    retained = [
        make_reading(fetched=700),
        make_reading(on=2, fetched=900),
        make_reading(on=2, fetched=899),
        make_reading(None, fetched=1),
    ]
    expired = [make_reading(fetched=fetched) for fetched in range(1, 700)] + [
        make_reading(ingested_at=None)
    ]
    with writes_to(maintenance.RETAINED) as plans:
        maintenance.apply_retention(
            lakehouse, readings(*retained, *expired, *[retained[0]] * copies)
        )
    assert f"Exchange hashpartitioning({shuffled_by}#" in plans[0]
    assert_same_rows(lakehouse.read(maintenance.RETAINED), readings(*retained))


def test_merge_actions_and_upsert_each_shuffle_once(lakehouse):
    existing = [
        make_reading(),
        make_reading(on=2),
        make_reading(on=3, ingested_at=None, batch_id=None),
    ]
    incoming = [
        make_reading(fetched=401),
        make_reading(on=2, fetched=1),
        existing[2],
        make_reading(on=4),
    ]
    actions_df = merge_actions(
        layers.publish_silver(lakehouse, readings(*existing)), readings(*incoming)
    )
    assert len(get_shuffle_partitionings(actions_df)) == 1
    assert [row.merge_action for row in sorted(actions_df.collect())] == [
        "updated",
        "kept",
        "kept",
        "inserted",
    ]
    with writes_to(SILVER) as plans:
        incremental.apply_readings(lakehouse, readings(*incoming), marts=[])
    assert [plan.count("- Exchange ") for plan in plans] == [1]
    assert_same_rows(
        lakehouse.read(SILVER), builders.make_silver_df(*existing, *incoming)
    )


def test_rollback_selects_batches_without_shuffling_readings(spark_setting, lakehouse):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    bronze_df = readings(make_reading(fetched=1), make_reading(fetched=2))
    layers.publish_silver(lakehouse, bronze_df)
    with writes_to(maintenance.WITHDRAWN) as plans:
        maintenance.roll_back(
            lakehouse, bronze_df, readings(make_reading(fetched=2)), "second"
        )
    assert [plan.count("- Exchange ") for plan in plans] == [
        0
    ] and "SortMergeJoin" not in plans[0]
    assert_same_rows(
        lakehouse.read(SILVER), builders.make_silver_df(make_reading(fetched=1))
    )


def test_stream_reads_compressed_files_exactly_once(workspace):
    files = {"a.jsonl": ["1", "é"], "b.jsonl": ["2"], "c.jsonl": ["3"]}
    received_rows = []
    for stream in workspace.land_in_deliveries(builders.lines(files), compress=True):
        workspace.runner.each_delivery(
            stream.select("line_text"),
            lambda batch_df, _: received_rows.extend(batch_df.collect()),
        )
    assert sorted(row.line_text for row in received_rows) == ["1", "2", "3", "é"]
    assert {
        part_file.suffix for part_file in Path(workspace.landing_folder).rglob("part-*")
    } == {".gz"}


def test_compaction_colocates_adjacent_rows(lakehouse):
    df = readings(*(make_reading(f"{i:04d}") for i in range(6000)))
    digests = [F.sha2(F.concat("location_id", F.lit(salt)), 256) for salt in "abc"]
    lakehouse.append(
        DEDUPLICATED_READINGS,
        df.withColumn("city", F.concat(*digests)).coalesce(1),
        grouped=True,
    )
    compaction.compact(lakehouse, DEDUPLICATED_READINGS, target_bytes=2**18)
    stored_df = lakehouse.read_stored(DEDUPLICATED_READINGS).select(
        "location_id", "_metadata.file_name"
    )
    files = [row.file_name for row in sorted(stored_df.collect())]
    assert len(files) == 6000 and len(set(files)) > 1 and files[::2] == files[1::2]


def test_reconciliation_counts_versions_with_range_partitioning(spark):
    rows = [make_reading(), make_reading(), make_reading(fetched=1)]
    report_df = audits.reconcile_layers(
        readings(*rows),
        builders.make_silver_df(*rows),
        gold.daily_state(builders.make_silver_df(*rows)),
    )
    assert (
        "RepartitionByExpression [location_id"
        in report_df._jdf.queryExecution().analyzed().toString()
    )
    assert_same_rows(report_df, [(day(1), 3, 0, 1, 1, 1, 1, True)])


@pytest.mark.parametrize(
    "name",
    [
        "fill_missing_days",
        "temperature_anomalies",
        "implausible_readings",
        "adjusted_state_temperature",
        "impute_mean_temperature",
        "temperature_shifts",
        "silver_upsert",
    ],
)
def test_readings_queries_limit_partition_size(spark, awkward_dir, name):
    new_session = spark.newSession()
    all_queries()[name](new_session, awkward_dir)
    assert new_session.conf.get("spark.sql.files.maxPartitionBytes") == str(4 * 2**20)
    assert (
        new_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    )
