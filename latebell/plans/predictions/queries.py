"""Queries that train a model on the incidents and apply it."""

from pyspark.sql import DataFrame, SparkSession

from latebell.models.delay_intent import propose_corrections
from latebell.models.forecast import backtest_forecast
from latebell.models.imputation import impute_delays, impute_reasons
from latebell.models.route_clusters import cluster_routes
from latebell.operators.cleaning import incident_events
from latebell.sources.tables import read_table


def missing_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay minutes for every incident, to impute blank, unparsable or implausible delays."""
    return impute_delays(read_table(spark, data_dir, "incidents"))


def missing_reason_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a reason for every incident, as a suggested value where the reason is missing."""
    return impute_reasons(read_table(spark, data_dir, "incidents"))


def boro_incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily incident count forecasts per borough over the last four weeks, using earlier days as history."""
    return backtest_forecast(
        incident_events(read_table(spark, data_dir, "incidents"), "boro")
    )


def route_reason_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four groups by their distribution of incident reasons."""
    return cluster_routes(
        incident_events(read_table(spark, data_dir, "incidents"), "route_no", "reason")
    )


def delay_text_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrected minutes for delay texts that the rule-based parser likely misinterpreted."""
    return propose_corrections(read_table(spark, data_dir, "incidents"))
