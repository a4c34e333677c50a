"""Predict net barrels from gross barrels and quality readings, to validate or impute net values."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.accounting import is_live
from haulbook.functions.numbers import clip
from haulbook.sources.scratch import materialize

_READINGS = ("observed_temperature", "converted_gravity", "bsw_percent")
_STANDARD_TEMPERATURE = 60

# Huber threshold: net-to-gross residuals up to this size are noise; larger ones are down-weighted.
_ORDINARY_ERROR = 0.001


def _build_features() -> Column:
    """Build the feature vector: sediment, temperature delta, gravity and an interaction term.

    Net volume excludes sediment, and lighter oil shrinks more as it cools to standard temperature.
    Readings are clipped to physically possible ranges so that a typo cannot distort the fit.
    """
    temp_delta = clip(F.col("observed_temperature"), -50, 250) - _STANDARD_TEMPERATURE
    gravity = clip(F.col("converted_gravity"), 0, 100)
    sediment = clip(F.col("bsw_percent"), 0, 100)
    return array_to_vector(F.array(sediment, temp_delta, gravity, temp_delta * gravity))


def _fit_net_share(training: DataFrame) -> LinearRegressionModel:
    """Fit least squares, then refit with Huber weights to down-weight mistyped net volumes."""
    regression = LinearRegression(solver="normal", regParam=1e-9)
    abs_error = F.abs(F.col("label") - F.col("prediction"))
    weight = _ORDINARY_ERROR / F.greatest(abs_error, F.lit(_ORDINARY_ERROR))
    weighted = regression.fit(training).transform(training).withColumn("weight", weight)
    return regression.setWeightCol("weight").fit(weighted.drop("prediction"))


def predict_net_barrels(ledger: DataFrame, start: date) -> DataFrame:
    """Fit the net-to-gross ratio on hauls before ``start`` and predict net barrels from then on."""
    gross = F.col("gross_barrels")
    net = F.col("net_barrels")
    valid_hauls = ledger.filter(is_live() & (gross > 0)).dropna(subset=_READINGS)
    output_cols = [
        "tank_id",
        "ticket_number",
        "record_date",
        "gross_barrels",
        "net_barrels",
    ]
    featurized = valid_hauls.select(*output_cols, _build_features().alias("features"))
    history = featurized.filter((F.col("record_date") < start) & (net > 0))
    holdout = featurized.filter(F.col("record_date") >= start)

    net_ratio = clip(net / gross, 0, 2).alias("label")
    training = materialize(history.select("features", net_ratio), "training")
    if training.isEmpty():
        return holdout.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_net")
        )
    predictions = _fit_net_share(training).transform(holdout)
    return predictions.select(
        *output_cols, (gross * F.col("prediction")).alias("predicted_net")
    )
