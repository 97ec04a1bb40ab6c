"""Command-line interface with one subcommand per job."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.dates import DEFAULT_DAYS_BACK
from isohyet.operators import gold
from isohyet.operators.frames import create_single_row_df
from isohyet.operators.locations import default_locations
from isohyet.operators.quality import build_check_report
from isohyet.operators.requests import ServiceConfig, create_single_run
from isohyet.plans import (
    compaction,
    incremental,
    layers,
    maintenance,
    quarantine,
    releases,
    schedule,
)
from isohyet.plans.archive import Archive
from isohyet.plans.ingest import Ingest, RequestedResponses, RunAbortedError
from isohyet.plans.refresh import Refresh, RefreshReport, ExitStatus
from isohyet.queries.index import all_queries
from isohyet.schemas import LOCATION, to_ddl
from isohyet.session import build_session
from isohyet.sources import landing
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.service import LiveTransport, RecordedResponses
from isohyet.sources.tables import BRONZE, BY_CITY, DAILY_STATE, LAYERS, SILVER
from isohyet.streaming.layers import stream_lines_to_all_layers
from isohyet.streaming.readings import DEDUPLICATED_READINGS
from isohyet.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

_REPORTS = {
    "weather_by_city": (BY_CITY, gold.warmest_cities_first),
    "daily_state": (DAILY_STATE, gold.newest_days_first),
}
_PARTITIONED_TABLES = {
    table.name: table for table in (BRONZE, DEDUPLICATED_READINGS, SILVER, DAILY_STATE)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 3 if a bad response aborted a run, otherwise 1 if a data check failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("isohyet").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        return options.job(spark, options) or ExitStatus.SUCCEEDED
    except (
        layers.ChecksFailedError,
        layers.InvalidLinesError,
        landing.HiddenRawFilesError,
        RunAbortedError,
    ) as exc:
        log.error("%s", exc)
        return (
            ExitStatus.FETCH_FAILED
            if isinstance(exc, RunAbortedError)
            else ExitStatus.CHECKS_FAILED
        )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> ExitStatus:
    """Ingest, archive, rebuild all layers and check them."""
    refresh = Refresh(
        _build_ingest(spark, options),
        _build_lakehouse(spark, options),
        _build_archive(options),
        options.strict,
    )
    return refresh.run(_build_runs(spark, options)).verdict


def _update(spark: SparkSession, options: argparse.Namespace) -> ExitStatus:
    """Ingest, archive, and update only the partitions that the new runs change."""
    lakehouse = _build_lakehouse(spark, options)
    outcomes = schedule.run_schedule(
        _build_ingest(spark, options), lakehouse, _build_runs(spark, options)
    )
    _build_archive(options).store(spark, options.landing, only_changed=True)
    _output_result(
        lakehouse.read(schedule.RUN_LOG).orderBy("run_id", ascending=False), options
    )
    return RefreshReport(outcomes).verdict


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream newly landed files through all layers, each exactly once."""
    runner = StreamRunner(options.checkpoint, options.every)
    stream_lines_to_all_layers(
        landing.stream_lines(spark, options.landing),
        _build_lakehouse(spark, options),
        runner,
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace all layers from the landed files."""
    layers.rebuild(_build_lakehouse(spark, options), options.landing, options.strict)


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the archive back into the landing folder and rebuild."""
    _build_archive(options).restore(spark, options.landing)
    _rebuild(spark, options)


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Withdraw a batch from silver and gold, and list the rows that fall back or vanish."""
    lakehouse = _build_lakehouse(spark, options)
    batch_df = create_single_row_df(spark, batch_id=options.batch_id)
    _output_result(
        maintenance.roll_back(
            lakehouse, lakehouse.read(BRONZE), batch_df, options.batch_id
        ),
        options,
    )


def _retain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of bronze without its repeats and old superseded versions."""
    lakehouse = _build_lakehouse(spark, options)
    active_bronze_df = layers.exclude_withdrawn(lakehouse, lakehouse.read(BRONZE))
    _output_result(
        maintenance.apply_retention(lakehouse, active_bronze_df, options.keep_days),
        options,
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair quarantined lines, and carry those that become sound into all layers."""
    lakehouse = _build_lakehouse(spark, options)
    quarantine.replay_quarantine(
        lakehouse, on_loaded=partial(incremental.apply_readings, lakehouse)
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of a table."""
    compaction.compact(
        _build_lakehouse(spark, options),
        _PARTITIONED_TABLES[options.name],
        options.target_mib * 2**20,
    )


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Audit the four tables and commit them to a catalog for outside readers."""
    namespaces = dict.fromkeys(LAYERS, options.to_namespace)
    lakehouse = _build_lakehouse(spark, options)
    target = replace(
        lakehouse,
        catalog=options.to_catalog,
        namespaces=namespaces,
        table_format=options.to_format,
    )
    releases.commit_release(
        target, layers.exclude_withdrawn(lakehouse, lakehouse.read_stored(BRONZE))
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the declared checks on the published tables."""
    tables = layers.read_layer_tables(_build_lakehouse(spark, options))
    report_df = (
        build_check_report(tables, layers.LAYER_RULES)
        .orderBy("table_name", "column_name")
        .cache()
    )
    _output_result(report_df, options)
    layers.require_checks_passed(report_df)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a gold table in report order."""
    table, sort_report = _REPORTS[options.name]
    _output_result(sort_report(_build_lakehouse(spark, options).read(table)), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _output_result(all_queries()[options.name](spark, options.data), options)


def _build_lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    namespaces = {layer: getattr(options, layer) for layer in LAYERS}
    return Lakehouse(
        spark,
        options.tables,
        options.catalog,
        namespaces,
        options.format,
        options.location_buckets,
    )


def _build_archive(options: argparse.Namespace) -> Archive:
    return Archive(options.archive, options.archive_prefix)


def _build_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.runs:
        return spark.read.parquet(options.runs)
    return create_single_run(spark, options.run_date, options.days_back)


def _read_locations(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return default_locations(spark)
    if path.endswith(".csv"):
        return spark.read.csv(
            path,
            to_ddl(LOCATION),
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            escape='"',
        )
    return spark.read.parquet(path)


def _build_ingest(spark: SparkSession, options: argparse.Namespace) -> Ingest:
    if options.recorded:
        responses = RecordedResponses(spark.read.parquet(options.recorded))
    else:
        service_config = ServiceConfig(
            options.endpoint, options.variables, options.time_zone
        )
        silver_df = (
            _build_lakehouse(spark, options).read(SILVER) if options.fill_gaps else None
        )
        responses = RequestedResponses(
            LiveTransport(options.connections, options.rate), service_config, silver_df
        )
    locations_df = _read_locations(spark, options.locations)
    return Ingest(
        responses,
        locations_df,
        options.landing,
        options.source,
        options.strict,
        options.compress,
    )


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    elif options.show is not None:
        df.show(options.show, truncate=False)
    else:
        csv.writer(sys.stdout, lineterminator="\n").writerows(
            chain([df.columns], df.toLocalIterator())
        )


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help="folder that holds the tables")
    parser.add_argument("--catalog", default=Lakehouse.catalog)
    parser.add_argument("--format", default=Lakehouse.table_format, help="table format")
    parser.add_argument(
        "--location-buckets",
        type=int,
        default=Lakehouse.location_buckets,
        help="parts of a month in a new silver",
    )
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}", default=layer, help=f"namespace of the {layer} layer"
        )


def _add_landing_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder that holds the raw files"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_landing_option(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="folder that keeps the stream's progress"
    )
    parser.add_argument(
        "--every",
        help='keep running at an interval such as "5 minutes" (default: catch up and end)',
    )


def _add_file_options(parser: argparse.ArgumentParser) -> None:
    _add_landing_option(parser)
    parser.add_argument(
        "--strict", action="store_true", help="fail on any stopped run or unsound line"
    )


def _add_archive_options(
    parser: argparse.ArgumentParser, required: bool = False
) -> None:
    parser.add_argument("--archive", required=required, help="root of the raw archive")
    parser.add_argument("--archive-prefix", default=Archive.prefix)


def _add_ingest_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--endpoint", help="URL of the weather service")
    source_group.add_argument(
        "--recorded", help="Parquet table of recorded responses to use instead"
    )
    parser.add_argument(
        "--locations", help="Parquet or CSV location list (default: the built-in list)"
    )
    schedule_group = parser.add_mutually_exclusive_group()
    schedule_group.add_argument(
        "--run-date",
        type=datetime.fromisoformat,
        help="start of the run in UTC (default: now)",
    )
    schedule_group.add_argument("--runs", help="Parquet run calendar to catch up on")
    parser.add_argument(
        "--days-back",
        type=int,
        default=DEFAULT_DAYS_BACK,
        help="length of the lookback window",
    )
    parser.add_argument(
        "--fill-gaps",
        action="store_true",
        help="ask the service for the days that silver lacks",
    )
    parser.add_argument(
        "--time-zone",
        default=ServiceConfig.time_zone,
        help="zone in which the requested days begin",
    )
    parser.add_argument(
        "--variables",
        nargs="+",
        default=ServiceConfig.variables,
        help="daily variables to request",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=LiveTransport.connections,
        help="open requests per task",
    )
    parser.add_argument(
        "--rate",
        type=float,
        default=LiveTransport.requests_per_second,
        help="requests per second",
    )
    parser.add_argument(
        "--source", default=Ingest.source, help="name that the records are stamped with"
    )
    parser.add_argument(
        "--compress",
        action="store_true",
        help="land the pieces of new batches as gzip files",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        help="print a table of this many rows (default: all rows, as CSV)",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="isohyet", description="A lakehouse for daily weather observations."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job, *option_groups) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "refresh",
        _refresh,
        _add_table_options,
        _add_file_options,
        _add_archive_options,
        _add_ingest_options,
    )
    add_command(
        "update",
        _update,
        _add_table_options,
        _add_file_options,
        _add_archive_options,
        _add_ingest_options,
        _add_output_options,
    )
    add_command("watch", _watch, _add_table_options, _add_stream_options)
    add_command("rebuild", _rebuild, _add_table_options, _add_file_options)
    _add_archive_options(
        add_command("restore", _restore, _add_table_options, _add_file_options),
        required=True,
    )
    add_command(
        "rollback", _rollback, _add_table_options, _add_output_options
    ).add_argument("batch_id")
    retain_parser = add_command(
        "retain", _retain, _add_table_options, _add_output_options
    )
    retain_parser.add_argument(
        "--keep-days", type=int, default=maintenance.DEFAULT_RETENTION_DAYS
    )
    add_command("replay", _replay, _add_table_options)
    compact_parser = add_command("compact", _compact, _add_table_options)
    compact_parser.add_argument("name", choices=_PARTITIONED_TABLES)
    compact_parser.add_argument(
        "--target-mib",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
        help="file size",
    )
    release_parser = add_command("release", _release, _add_table_options)
    release_parser.add_argument("--to-catalog", default=Lakehouse.catalog)
    release_parser.add_argument("--to-namespace", default="released")
    release_parser.add_argument(
        "--to-format",
        default=Lakehouse.table_format,
        help="table format, such as iceberg",
    )
    add_command("check", _check, _add_table_options, _add_output_options)
    add_command(
        "report", _report, _add_table_options, _add_output_options
    ).add_argument("name", choices=_REPORTS)
    query_parser = add_command("query", _query, _add_output_options)
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    return parser
