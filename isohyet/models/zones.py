"""K-means clustering of locations into climate zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.operators.silver import nullify_non_finite_measures
from isohyet.sources.scratch import materialize

# Variation across locations below this threshold is treated as floating-point noise.
_EPSILON = 1e-12


def cluster_climate_zones(
    silver: DataFrame, num_zones: int = 4, min_days: int = 300, starts: int = 3
) -> DataFrame:
    """Cluster locations on standardized mean temperature, temperature variability, precipitation and wind speed.

    K-means converges to a local optimum, so it is run ``starts`` times and the lowest-cost model is used.
    """
    features = {
        "avg_temperature_celsius": F.avg("temperature_2m_mean"),
        "temperature_stddev": F.stddev_pop("temperature_2m_mean"),
        "avg_precipitation_mm": F.avg("precipitation_sum"),
        "avg_wind_kmh": F.avg("wind_speed_10m_max"),
    }
    location_stats = (
        nullify_non_finite_measures(silver)
        .dropna(
            subset=["temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max"]
        )
        .groupBy("location_id")
        .agg(
            F.count("*").alias("days"),
            *(value.alias(name) for name, value in features.items())
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )
    location_stats = materialize(location_stats, "climates")
    scales = location_stats.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in features)
    ).first()
    non_constant = {
        name: (mean, stddev)
        for name, (mean, stddev) in scales.asDict().items()
        if (stddev or 0) > _EPSILON
    }
    if not non_constant:
        return location_stats.withColumn("zone_id", F.lit(0))

    standardized = F.array(
        *(
            (F.col(name) - mean) / stddev
            for name, (mean, stddev) in non_constant.items()
        )
    )
    features_df = location_stats.withColumn("features", array_to_vector(standardized))
    k_means = KMeans(k=num_zones, maxIter=100, tol=1e-2, predictionCol="zone_id")
    models = (k_means.fit(features_df, {k_means.seed: seed}) for seed in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
