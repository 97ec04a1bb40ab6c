"""Defaults, validation and joins for the list of monitored locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.geo import has_valid_coordinates
from isohyet.functions.measures import is_distinct_from, is_missing
from isohyet.schemas import LOCATION, MEASURES, LOCATION_ATTRIBUTES, to_ddl

# The locations monitored when no list is given: six state capitals of southern and southeastern Brazil.
DEFAULT_LOCATIONS = (
    ("sao_paulo", "São Paulo", "SP", "BR", -23.5505, -46.6333),
    ("rio_de_janeiro", "Rio de Janeiro", "RJ", "BR", -22.9068, -43.1729),
    ("belo_horizonte", "Belo Horizonte", "MG", "BR", -19.9167, -43.9345),
    ("curitiba", "Curitiba", "PR", "BR", -25.4284, -49.2733),
    ("porto_alegre", "Porto Alegre", "RS", "BR", -30.0346, -51.2177),
    ("florianopolis", "Florianópolis", "SC", "BR", -27.5949, -48.5482),
)

COORDINATE_COLUMNS = ["latitude", "longitude"]


def default_locations(spark: SparkSession) -> DataFrame:
    """Return the default locations as a DataFrame."""
    return spark.createDataFrame(DEFAULT_LOCATIONS, to_ddl(LOCATION))


def validate_locations(locations: DataFrame) -> DataFrame:
    """Select the six location columns, raising ``ValueError`` if any is missing or has the wrong type."""
    actual_types = dict(locations.dtypes)
    errors = [
        f"{name} must be {sql_type} but is {actual_types.get(name, 'absent')}"
        for name, sql_type in LOCATION.items()
        if actual_types.get(name) != sql_type
    ]
    if errors:
        raise ValueError("Not a location list: " + "; ".join(errors))
    return locations.select(*LOCATION)


def annotate_locations(locations: DataFrame) -> DataFrame:
    """Flag missing or out-of-range coordinates, and count the locations that share each valid coordinate pair."""
    status = (
        F.when(is_missing("latitude") | is_missing("longitude"), "missing")
        .when(has_valid_coordinates(), "ok")
        .otherwise("out_of_range")
    )
    annotated = validate_locations(locations).withColumn("coordinate_status", status)
    counts = (
        annotated.filter(has_valid_coordinates())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.count("*").alias("same_spot_locations"))
    )
    return annotated.join(counts, COORDINATE_COLUMNS, "left").select(
        *annotated.columns, "same_spot_locations"
    )


def join_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Join location attributes onto each row, replacing any existing ones. Unmatched rows are dropped."""
    return rows.drop(*LOCATION_ATTRIBUTES).join(
        validate_locations(locations), "location_id"
    )


def restate_location_attributes(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Restate history with current attributes, so that a renamed or moved location is consistent across its rows."""
    current = validate_locations(locations).select(
        "location_id", F.struct(*LOCATION_ATTRIBUTES).alias("listed")
    )
    original = F.struct(*LOCATION_ATTRIBUTES)
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(is_distinct_from(original, F.col("listed")), "restated")
        .otherwise("same")
    )
    return (
        silver.join(current, "location_id", "left")
        .withColumns(
            {"place": F.coalesce("listed", original), "location_status": status}
        )
        .select("weather_date", "location_id", "place.*", *MEASURES, "location_status")
    )
