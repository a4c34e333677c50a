"""Predict which booked tickets accountants will void, to prioritise new tickets for review."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.functions.numbers import clip
from haulbook.models import ConvergenceError
from haulbook.sources.scratch import materialize

# Per reading: (plausible minimum, plausible maximum, typical value used to impute nulls).
_READINGS = {
    "gross_barrels": (0, 250, 180),
    "bsw_percent": (0, 5, 0.5),
    "observed_temperature": (0, 130, 65),
}


def _build_features() -> Column:
    """Build the feature vector: manual-entry flag, missing-net flag and clipped readings."""
    is_manual_entry = ~F.col("data_source_code").eqNullSafe(codes.LOAD_SOURCE)
    flags = [flag.cast("double") for flag in (is_manual_entry, F.isnull("net_barrels"))]
    readings = [
        F.coalesce(clip(F.col(name), low, high), F.lit(default))
        for name, (low, high, default) in _READINGS.items()
    ]
    return array_to_vector(F.array(*flags, *readings))


def predict_voided_tickets(
    ledger: DataFrame, start: date, tolerance: float = 1e-4, max_iterations: int = 1000
) -> DataFrame:
    """Fit a logistic regression on the rows before ``start``, and score the rows from then on.

    If the training set is empty or has only one class, no model is fitted and all scores are equal.

    Raises:
        ConvergenceError: If the fit has not converged to ``tolerance`` before ``max_iterations``.
    """
    output_cols = ["tank_id", "ticket_number", "record_date", "voided"]
    featurized = ledger.dropna(subset="delete_flag").withColumns(
        {"voided": F.col("delete_flag") == codes.VOIDED, "features": _build_features()}
    )
    history = featurized.filter(F.col("record_date") < start)
    holdout = featurized.filter(F.col("record_date") >= start).select(
        *output_cols, "features"
    )

    label = F.col("voided").cast("double").alias("label")
    training = materialize(history.select("features", label), "training")
    void_rate = training.agg(F.avg("label")).first()[0] or 0.0
    if void_rate in (0.0, 1.0):
        return holdout.select(*output_cols, F.lit(void_rate).alias("void_score"))
    model = LogisticRegression(
        regParam=1e-3, maxIter=max_iterations, tol=tolerance
    ).fit(training)
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"the regression still improves after {max_iterations} iterations"
        )
    score = vector_to_array(F.col("probability"))[1]
    return model.transform(holdout).select(*output_cols, score.alias("void_score"))
