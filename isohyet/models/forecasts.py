"""Models trained on dates before a cutoff and evaluated on dates from the cutoff onward.

Each model is linear in a few engineered features, so MLlib trains it on all rows and inference is a plain column
expression. Missing features are filled with 0, and all features are clipped to limit the influence of outliers.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.days import day_number, trailing_days_window
from isohyet.functions.measures import MODERATE_RAIN_MM, clamp, finite_or_null
from isohyet.models.curves import DAYS_PER_YEAR
from isohyet.operators.silver import nullify_non_finite_measures
from isohyet.sources.scratch import materialize

# Just enough regularization to keep the system solvable when features are constant or collinear.
_RIDGE = 1e-5
_FEATURE_LIMIT = 40.0
# Mean temperature rarely deviates from last week's by more than this. Larger deviations are likely outliers.
_MAX_SWING_CELSIUS = 6.0


@dataclass(frozen=True)
class Backtest:
    """A model's ``predictions`` and a single row of ``scores`` comparing its holdout error with a naive baseline."""

    predictions: DataFrame
    scores: DataFrame


def next_day_temperature(silver: DataFrame, cutoff: date) -> Backtest:
    """Forecast the mean temperature as the previous day's value plus mean-reversion and seasonal terms."""
    temperature = F.col("temperature_2m_mean")
    previous = _lagged_mean(temperature)
    weekly_mean_delta = _lagged_mean(temperature, days=7) - previous
    features = {
        "to_day_before": _lagged_mean(temperature, ago=2) - previous,
        "to_last_week": weekly_mean_delta,
        "plausibly_to_last_week": _fill_and_clip(weekly_mean_delta, _MAX_SWING_CELSIUS),
        "to_last_month": _lagged_mean(temperature, days=30) - previous,
        "wetness": _log_precipitation(_lagged_mean(F.col("precipitation_sum"))),
        **_seasonal_features(),
    }
    examples = _materialize_examples(
        silver, features, {"actual_celsius": temperature, "previous_celsius": previous}
    )
    actual = F.col("actual_celsius")
    previous = F.col("previous_celsius")
    is_training = F.col("weather_date") < cutoff

    change = _fit_linear_regression(
        examples.filter(is_training), _fill_and_clip(actual - previous)
    )
    predictions = (
        examples.filter(~is_training)
        .withColumn("forecast_celsius", previous + change)
        .drop("features")
    )
    errors = {
        "model_rmse": F.col("forecast_celsius") - actual,
        "persistence_rmse": previous - actual,
    }
    scores = predictions.agg(
        *(F.sqrt(F.avg(error * error)).alias(name) for name, error in errors.items())
    )
    return Backtest(predictions, scores)


def rain_tomorrow(silver: DataFrame, cutoff: date) -> Backtest:
    """Predict the probability of a rainy day using logistic regression on lagged precipitation."""
    precipitation = F.col("precipitation_sum")
    is_rainy = precipitation >= MODERATE_RAIN_MM
    previous = _lagged_mean(precipitation)
    features = {
        "was_wet": (previous > 0).cast("double"),
        "wetness": _log_precipitation(previous),
        "wetness_day_before": _log_precipitation(_lagged_mean(precipitation, ago=2)),
        "rainy_share_last_month": _lagged_mean(is_rainy.cast("double"), days=30),
        **_seasonal_features(),
    }
    examples = _materialize_examples(
        silver, features, {"was_rainy": F.when(previous.isNotNull(), is_rainy)}
    )
    label = F.col("was_rainy").cast("double")
    is_training = F.col("weather_date") < cutoff

    train_df = examples.filter(is_training)
    base_rate = train_df.agg(F.avg(label)).first()[0]
    baseline = F.lit(0.5 if base_rate is None else base_rate)
    if base_rate in (None, 0.0, 1.0):
        probability = baseline
    else:
        model = LogisticRegression(regParam=_RIDGE, tol=1e-5).fit(
            _to_labeled_vectors(train_df, label)
        )
        probability = 1 / (1 + F.exp(-_linear_score(model)))
    predictions = (
        examples.filter(~is_training)
        .withColumn("rain_probability", probability)
        .drop("features")
    )
    errors = {
        "model_brier": F.col("rain_probability") - label,
        "constant_brier": baseline - label,
    }
    return Backtest(
        predictions,
        predictions.agg(
            *(F.avg(error * error).alias(name) for name, error in errors.items())
        ),
    )


def missing_mean_temperature(silver: DataFrame, cutoff: date) -> Backtest:
    """Impute the mean temperature from the daily min and max, for rows with a missing mean and for holdout rows."""
    t_min, t_max, t_mean = (
        F.col(f"temperature_2m_{stat}") for stat in ("min", "max", "mean")
    )
    midpoint = t_min / 2 + t_max / 2
    spread = t_max - t_min
    log_precip = _log_precipitation(F.col("precipitation_sum"))
    features = {
        "spread": spread,
        "wetness": log_precip,
        "wet_spread": spread * F.signum(log_precip),
        **_seasonal_features(),
    }
    split = (
        F.when(t_mean.isNull(), "missing")
        .when(F.col("weather_date") >= cutoff, "holdout")
        .otherwise("training")
    )
    columns = [
        "weather_date",
        "location_id",
        split.alias("case_kind"),
        t_min,
        t_max,
        t_mean,
        _pack_features(features),
    ]
    examples = materialize(
        nullify_non_finite_measures(silver).filter(t_min <= t_max).select(*columns),
        "cases",
    )
    is_training = F.col("case_kind") == "training"

    # Estimates are clamped to the daily range, so clamp the training target too: out-of-range values add no signal.
    offset = _fit_linear_regression(
        examples.filter(is_training),
        _fill_and_clip(clamp(t_mean, t_min, t_max) - midpoint),
    )
    estimate = clamp(midpoint + offset, t_min, t_max)
    predictions = (
        examples.filter(~is_training)
        .withColumn("estimated_mean_celsius", estimate)
        .drop("features")
    )
    errors = {
        "model_mae": F.col("estimated_mean_celsius") - t_mean,
        "midpoint_mae": midpoint - t_mean,
    }
    return Backtest(
        predictions,
        predictions.agg(
            *(F.avg(F.abs(error)).alias(name) for name, error in errors.items())
        ),
    )


def _lagged_mean(value: Column, days: int = 1, ago: int = 1) -> Column:
    """Return the per-location rolling mean over ``days`` days, ending ``ago`` days before the current row."""
    return F.avg(value).over(trailing_days_window(days, ending_days_ago=ago))


def _log_precipitation(precipitation_mm: Column) -> Column:
    return F.log1p(F.greatest(precipitation_mm, F.lit(0.0)))


def _seasonal_features() -> dict[str, Column]:
    """Encode the day of year as sine and cosine features, with interaction terms for the northern hemisphere."""
    angle = 2 * math.pi * F.dayofyear("weather_date") / DAYS_PER_YEAR
    terms = {"season_sin": F.sin(angle), "season_cos": F.cos(angle)}
    return terms | {
        f"northern_{name}": F.when(finite_or_null("latitude") > 0, term)
        for name, term in terms.items()
    }


def _fill_and_clip(value: Column, limit: float = _FEATURE_LIMIT) -> Column:
    return clamp(F.coalesce(value, F.lit(0.0)), F.lit(-limit), F.lit(limit))


def _pack_features(features: Mapping[str, Column]) -> Column:
    return F.struct(
        *(
            _fill_and_clip(value).cast("float").alias(name)
            for name, value in features.items()
        )
    ).alias("features")


def _materialize_examples(
    silver: DataFrame, features: Mapping[str, Column], required: Mapping[str, Column]
) -> DataFrame:
    """Materialize the rows that have all ``required`` values, for reuse in training, prediction and evaluation."""
    required_cols = [value.alias(name) for name, value in required.items()]
    df = nullify_non_finite_measures(silver).select("*", day_number())
    df = df.select(
        "weather_date", "location_id", *required_cols, _pack_features(features)
    )
    return materialize(df.dropna(subset=list(required)), "cases")


def _to_labeled_vectors(examples: DataFrame, label: Column) -> DataFrame:
    return examples.select(
        array_to_vector(F.array("features.*")).alias("features"), label.alias("label")
    )


def _fit_linear_regression(train_df: DataFrame, label: Column) -> Column:
    """Fit a least-squares model and return its prediction expression, or 0 if there is no training data."""
    labeled = _to_labeled_vectors(train_df, label)
    min_label, max_label = labeled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    return _linear_score(
        LinearRegression(solver="normal", regParam=_RIDGE).fit(labeled)
    )


def _linear_score(model) -> Column:
    # Round the coefficients because their last digits depend on task completion order.
    features = F.array("features.*")
    terms = (
        features[index] * round(float(weight), 8)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, 8)))
