"""Named queries that fit the models on a folder of tables.

Predictive models train only on rows before ``start``, so later rows serve as a holdout set.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.models import forecast, grades, net_barrels, tank_factor, voids
from haulbook.sources.tables import read_tables


def fit_tank_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each tank's barrels per inch from its hauls and flag whether it has a chart."""
    tables = read_tables(spark, folder)
    return tank_factor.fit_tank_factor(tables["run_tickets"], tables["strapping"])


def forecast_production(
    spark: SparkSession, folder: str, start: date = date(2024, 5, 18)
) -> DataFrame:
    """Forecast two weeks of production for each tank from its decline curve."""
    return forecast.forecast_production(read_tables(spark, folder)["tank_daily"], start)


def predict_net_barrels(
    spark: SparkSession, folder: str, start: date = date(2024, 4, 20)
) -> DataFrame:
    """Predict each haul's net barrels from its gross barrels and quality readings."""
    return net_barrels.predict_net_barrels(
        read_tables(spark, folder)["run_tickets"], start
    )


def predict_voided_tickets(
    spark: SparkSession, folder: str, start: date = date(2024, 4, 15)
) -> DataFrame:
    """Predict the probability that each booked ticket will be voided."""
    return voids.predict_voided_tickets(
        read_tables(spark, folder)["run_tickets"], start
    )


def cluster_crude_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tanks into four crude grades by gravity and sediment."""
    return grades.cluster_crude_grades(read_tables(spark, folder)["run_tickets"])
