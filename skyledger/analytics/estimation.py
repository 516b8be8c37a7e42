"""Estimate the daily mean temperature from the daily maximum and minimum."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import from_tenths
from skyledger.functions.weather import is_plausible_temperature

log = logging.getLogger(__name__)

# Every fifth day of the month is held out for testing.
TEST_DAY_STEP = 5


@dataclass(frozen=True)
class MeanTemperatureModel:
    """Linear model in tenths of a degree. Defaults to the midpoint of maximum and minimum."""

    max_weight: float = 0.5
    min_weight: float = 0.5
    intercept: float = 0.0

    def estimate_c(self) -> Column:
        """Return the mean in degrees Celsius, estimated from ``temp_max`` and ``temp_min``."""
        weighted_sum = (
            F.col("temp_max") * self.max_weight + F.col("temp_min") * self.min_weight
        )
        return from_tenths(weighted_sum + self.intercept)


def assign_split_roles(source: DataFrame) -> DataFrame:
    """Keep rows with a valid date, min and max, and set ``row_role`` to train, test or missing."""
    is_valid = (
        F.col("obs_date").isNotNull()
        & is_plausible_temperature("temp_min")
        & is_plausible_temperature("temp_max")
        & (F.col("temp_min") <= F.col("temp_max"))
    )
    has_label = F.col("temp_avg").between(F.col("temp_min"), F.col("temp_max"))
    is_holdout = F.dayofmonth("obs_date") % TEST_DAY_STEP == 0
    role = (
        F.when(has_label & is_holdout, "test")
        .when(has_label, "train")
        .otherwise("missing")
    )
    return source.filter(is_valid).select(
        "station_id",
        "obs_date",
        "temp_avg",
        "temp_max",
        "temp_min",
        role.alias("row_role"),
    )


def fit_mean_temperature(train_df: DataFrame) -> MeanTemperatureModel:
    """Fit a least-squares model from means and covariances computed in a single pass.

    Falls back to the midpoint model if the training set is empty.
    """
    features = ("temp_max", "temp_min")
    columns = (*features, "temp_avg")
    moments = train_df.agg(
        F.array(*(F.avg(column) for column in columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a in features for b in columns)).alias(
            "covariances"
        ),
    ).first()
    if None in moments.means:
        return MeanTemperatureModel()
    covariances = np.reshape(moments.covariances, (len(features), len(columns)))
    # Unlike np.linalg.solve, lstsq handles constant or collinear features.
    weights = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-12)[0]
    intercept = moments.means[-1] - weights @ moments.means[:-1]
    return MeanTemperatureModel(*weights.tolist(), float(intercept))


def compute_test_rmse(estimates: DataFrame) -> DataFrame:
    """Return one row with the test-set RMSE of the model and of the midpoint baseline."""

    def rmse(estimate: Column) -> Column:
        return F.sqrt(F.avg((estimate - from_tenths("temp_avg")) ** 2))

    return estimates.filter(F.col("row_role") == "test").agg(
        F.count("*").alias("test_rows"),
        rmse(F.col("estimate_c")).alias("rmse_c"),
        rmse(MeanTemperatureModel().estimate_c()).alias("midpoint_rmse_c"),
    )


def estimate_missing_temperature(source: DataFrame) -> DataFrame:
    """Fit on the training set, log the test RMSE and estimate the mean for every valid row."""
    split_df = assign_split_roles(source)
    model = fit_mean_temperature(split_df.filter(F.col("row_role") == "train"))
    estimates = split_df.withColumn("estimate_c", model.estimate_c())
    log.info("%s: %s", model, compute_test_rmse(estimates).first().asDict())
    return estimates
