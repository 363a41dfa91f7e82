"""Encode incident fields as categorical features and split incidents into training, test and imputation sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.times import hour_of_day


def _log2_bucket(value_sql: str) -> Column:
    return F.expr(f"floor(log2({value_sql} + 1))")


_DERIVED_FEATURES = {
    "afternoon": lambda: hour_of_day("event_time") >= 12,
    "riders": lambda: _log2_bucket(
        r"IF(riders RLIKE r'\A\d{1,9}\z', int(riders), NULL)"
    ),
    "delay": lambda: _log2_bucket("delay_minutes"),
}


def tokens(fields: Sequence[str]) -> Column:
    """Build an array with one `field=value` token per field. Nulls are treated as a separate category."""
    features = {
        name: _DERIVED_FEATURES[name]() if name in _DERIVED_FEATURES else name
        for name in fields
    }
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    ).alias("tokens")


def with_train_test_split(
    events_df: DataFrame, raw_df: DataFrame, has_label: Column
) -> DataFrame:
    """Add `role`: "fill" for unlabelled rows, "test" for labelled rows in the last delivery of `raw_df`, else "train"."""
    last_delivery = raw_df.selectExpr("max(delivery_no)").first()[0]
    is_holdout = F.col("delivery_no") == last_delivery
    return events_df.withColumn(
        "role",
        F.when(has_label, F.when(is_holdout, "test").otherwise("train")).otherwise(
            "fill"
        ),
    )
