"""Ingestion queries: plan and send weather service requests, then land and validate the raw files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.dates import DEFAULT_DAYS_BACK
from isohyet.operators import bronze, locations, payloads, raw_lines, requests
from isohyet.operators.frames import union_feeds
from isohyet.plans import layers, quarantine
from isohyet.plans.ingest import Ingest, export_readings, fetch
from isohyet.plans.loads import load_clean_files
from isohyet.queries.workspace import Workspace
from isohyet.schemas import MEASURES, VERSION
from isohyet.sources import landing
from isohyet.sources.datasets import Dataset
from isohyet.sources.service import RecordedResponses, RecordedTransport
from isohyet.sources.tables import LOCATIONS


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the location dimension, flagging locations that cannot be requested."""
    annotated = locations.annotate_locations(Dataset(spark, data_dir).locations())
    return Workspace(spark).lakehouse.replace(LOCATIONS, annotated)


def request_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2026, 2, 2),
    days_back: int = DEFAULT_DAYS_BACK,
    service: requests.ServiceConfig = requests.ServiceConfig(),
) -> DataFrame:
    """Build one request URL per location for the run date's lookback window."""
    run = requests.create_single_run(spark, run_date, days_back)
    return requests.plan_requests(
        run, Dataset(spark, data_dir).locations(), service
    ).drop("run_id")


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request windows needed to backfill the gaps in each listed location's series."""
    dataset = Dataset(spark, data_dir)
    return requests.plan_backfill(dataset.readings(), dataset.locations())


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests of the recorded scheduled runs through a transport and return one outcome per request."""
    dataset = Dataset(spark, data_dir)
    responses = dataset.responses()
    runs = (
        dataset.runs()
        .filter(F.col("run_kind") == "scheduled")
        .join(responses.select("run_id").distinct(), "run_id")
    )
    outcomes = fetch(
        requests.plan_requests(runs, dataset.locations()), RecordedTransport(responses)
    )
    return outcomes.select(
        "run_id", "location_id", "outcome", "http_status", "response_body"
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as usable, empty, or an error that fails its run."""
    validated = payloads.validate_responses(Dataset(spark, data_dir).responses())
    return validated.select(
        "response_id", "run_id", "location_id", "status", "day_count", "missing_fields"
    )


def explode_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode usable responses into one row per day and variable, including variables that were not requested."""
    return payloads.explode_variables(
        payloads.validate_responses(Dataset(spark, data_dir).responses())
    )


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each recorded run as one JSON Lines batch, and read the records back."""
    return raw_lines.parse_fields(_ingest_and_read_lines(spark, data_dir)).drop(
        "line_text"
    )


def land_requested_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded runs and aggregate every variable in the landed files, not just the six measures."""
    return raw_lines.aggregate_variable_totals(_ingest_and_read_lines(spark, data_dir))


def export_raw_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the legacy feed as landing-format batches, and read the lines back."""
    folder = Workspace(spark).landing_folder
    export_readings(Dataset(spark, data_dir).legacy_readings(), folder)
    lines = raw_lines.parse_fields(
        landing.read_batches(spark, folder), {"time": "string", "location_id": "string"}
    )
    return lines.select(
        "batch_name",
        F.col("time").cast("date").alias("weather_date"),
        "location_id",
        "line_text",
    )


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landing folder twice to simulate a rerun, and return the archive inventory."""
    workspace = Workspace.with_landed(Dataset(spark, data_dir).landing_lines())
    for _ in range(2):
        workspace.archive.store(spark, workspace.landing_folder)
    return workspace.archive.inventory(spark)


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the raw files, and whether the schema declares them."""
    return raw_lines.profile_fields(Dataset(spark, data_dir).raw_lines())


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed line and field that would fail a strict bronze load."""
    return bronze.cast_failures(Dataset(spark, data_dir).raw_lines())


def gated_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every landed file, and load only valid, non-duplicate files into bronze."""
    return load_clean_files(
        Workspace(spark).lakehouse, Dataset(spark, data_dir).landing_lines()
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, replay the quarantine twice with the default repairs, and return each quarantined line's outcome."""
    lines = Dataset(spark, data_dir).landing_lines()
    workspace = Workspace.with_landed(lines, in_order=False)
    layers.publish_bronze(workspace.lakehouse, workspace.landing_folder)
    replayed, _ = (quarantine.replay_quarantine(workspace.lakehouse) for _ in range(2))

    # Raw files do not store line IDs, so join on a hash of the text. Identical lines have the same outcome.
    digest = F.sha2("line_text", 256).alias("digest")
    reading = F.when(
        bronze.is_valid_line(),
        F.struct("weather_date", "location_id", *MEASURES, *VERSION),
    )
    outcomes = replayed.select(
        "file_name",
        digest,
        bronze.is_valid_line().alias("recovered"),
        reading.alias("reading"),
    )
    return (
        lines.select("line_id", "file_name", digest)
        .join(outcomes.dropDuplicates(["file_name", "digest"]), ["file_name", "digest"])
        .select("line_id", "file_name", "recovered", "reading.*")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy feeds by column name."""
    dataset = Dataset(spark, data_dir)
    return union_feeds(
        {
            "weather_readings": dataset.readings(),
            "legacy_readings": dataset.legacy_readings(),
        }
    )


def _ingest_and_read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    folder = Workspace(spark).landing_folder
    Ingest(RecordedResponses(dataset.responses()), dataset.locations(), folder).run(
        dataset.runs()
    )
    return landing.read_batches(spark, folder)
