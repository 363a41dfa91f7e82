"""Forecast each borough's daily incident count.

School traffic has weekly and yearly seasonality. Each forecast is therefore a weighted mean of all earlier
days with the same weekday, with the highest weights on recent weeks and the same period last year.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.functions.times import utc_date
from latebell.workspace import checkpointed

# Exponential decay with a half-life of six weeks.
_WEEKLY_DECAY = 0.5 ** (1 / 6)

# Additional weights for the same day last year and one week either side of it, keyed by lag in weeks.
_LAST_YEAR_WEIGHTS = {51: 1.5, 52: 3.0, 53: 1.5}


def _total_weight_sql(min_lag: str, max_lag: str) -> str:
    """Return SQL for the total weight of lags from `min_lag` to `max_lag` weeks, inclusive."""
    decay_term = f"(pow({_WEEKLY_DECAY}D, {min_lag}) - pow({_WEEKLY_DECAY}D, {max_lag} + 1)) / {1 - _WEEKLY_DECAY}D"
    seasonal_terms = (
        f"IF({lag} BETWEEN {min_lag} AND {max_lag}, {weight}D, 0)"
        for lag, weight in _LAST_YEAR_WEIGHTS.items()
    )
    return f"({' + '.join([decay_term, *seasonal_terms])})"


def backtest_forecast(events_df: DataFrame, test_days: int = 28) -> DataFrame:
    """Forecast the last `test_days` days from earlier data, alongside the actual `events` and a daily mean baseline."""
    # Use epoch days throughout: calendar differences shift dates before 1583 when they pass through Python.
    epoch_day = F.unix_date(utc_date("event_time")).alias("day")
    daily_counts_df = checkpointed(
        events_df.groupBy("boro", epoch_day).agg(F.expr("count(*) AS events"))
    )
    first_day, last_day = daily_counts_df.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    first_test_day = last_day + 1 - test_days

    # Pair every daily count with each test day. Days without events count as 0 by contributing only to the denominators.
    pairs_df = daily_counts_df.withColumn(
        "test_day", F.expr(f"explode(sequence({first_test_day}, {last_day}))")
    )
    in_history = f"day < {first_test_day}"
    lag = "(test_day - day) div 7"
    totals_df = pairs_df.groupBy("boro", "test_day").agg(
        F.expr("sum(IF(day = test_day, events, 0)) AS events"),
        F.expr(f"sum(IF({in_history}, events, 0)) AS history_events"),
        F.expr(
            f"sum(IF({in_history} AND (test_day - day) % 7 = 0, events * {_total_weight_sql(lag, lag)}, 0)) AS weighted"
        ),
    )
    weight_sum_sql = _total_weight_sql(
        f"(test_day - ({first_test_day})) div 7 + 1",
        f"(test_day - ({first_day})) div 7",
    )
    baseline_sql = f"try_divide(history_events, {first_test_day - first_day})"
    return totals_df.where("history_events > 0").selectExpr(
        "boro",
        "date_from_unix_date(test_day) AS event_day",
        "events",
        f"{baseline_sql} AS baseline",
        f"coalesce(try_divide(weighted, {weight_sum_sql}), {baseline_sql}) AS forecast",
    )
