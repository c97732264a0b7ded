"""Outlier scoring based on each window's Mahalanobis distance from the distribution of all windows."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from wardbeat.models.features import POINT_COLUMNS
from wardbeat.storage import materialize, store

# A correlation matrix with an eigenvalue at or below this threshold is numerically singular.
_MIN_EIGENVALUE = 1e-12


def fit_covariance(points: DataFrame) -> DataFrame:
    """Return a single-row model with the window count, mean vector and population covariance matrix."""
    return points.agg(
        count("*").alias("windows"),
        array(*[avg(name) for name in POINT_COLUMNS]).alias("mean"),
        array(
            *[
                array(*[covar_pop(row, column) for column in POINT_COLUMNS])
                for row in POINT_COLUMNS
            ]
        ).alias("covariance"),
    )


def squared_mahalanobis_distance(model: DataFrame) -> Column:
    """Return the squared distance under a `fit_covariance` model as a sum of squares; null if the model is singular."""
    params = model.first()
    covariance = np.array(params.covariance, dtype=float)
    stddevs = np.sqrt(covariance.diagonal())
    if (stddevs > 0).all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        if eigenvalues[0] > _MIN_EIGENVALUE:
            whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
            offsets = [
                col(name) - mean for name, mean in zip(POINT_COLUMNS, params.mean)
            ]
            return sum(
                sum(offset * weight for offset, weight in zip(offsets, row)) ** 2
                for row in whitening.tolist()
            )
    return lit(None).cast("double")


def score_windows(points: DataFrame, output: str) -> DataFrame:
    """Fit the covariance model, write it to `spread_model`, and add each point's outlier `score`."""
    points = materialize(points)
    return points.withColumn(
        "score",
        squared_mahalanobis_distance(
            store(fit_covariance(points), f"{output}/spread_model")
        ),
    )
