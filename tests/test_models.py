"""Test model accuracy on held-out rows. The incidents built here are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.models.delay_intent import propose_corrections
from latebell.models.forecast import backtest_forecast
from latebell.models.imputation import impute_delays, impute_reasons
from latebell.models.route_clusters import cluster_routes
from latebell.operators.cleaning import incident_events
from latebell.plans.predictions import queries
from latebell.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows, run_sql_definition, collect_rows


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def incidents(spark, rows: list[dict]) -> DataFrame:
    defaults = {"delivery_no": 1, "occurred_on": "2023-01-02T07:00:00.0"}
    records = [{"incident_id": n, **defaults, **row} for n, row in enumerate(rows)]
    return spark.createDataFrame(records, SCHEMAS["incidents"])


def test_delay_model_beats_median_baseline(spark, odd_data):
    result = queries.missing_delay_model(spark, odd_data)
    cleaned = run_sql_definition("incident_clean_table", odd_data)
    expected = [
        (
            incident_id,
            time,
            minutes,
            (
                "fill"
                if not 1 <= (minutes or 0) <= 300
                else "test" if delivery == 6 else "train"
            ),
        )
        for incident_id, time, minutes, delivery in collect_rows(
            cleaned.select([*result.columns[:3], "delivery_no"])
        )
    ]
    assert_same_rows(result.drop("predicted_minutes"), expected)
    pdf = to_pandas(result)
    test = pdf[pdf.role == "test"]
    median = pdf[pdf.role == "train"].delay_minutes.median()
    assert pdf.predicted_minutes.between(1, 300).all()
    assert (test.predicted_minutes - test.delay_minutes).abs().sum() <= 0.85 * (
        median - test.delay_minutes
    ).abs().sum()


def test_reason_model_beats_majority_class_baseline(spark, odd_data):
    result = queries.missing_reason_model(spark, odd_data)
    cleaned = run_sql_definition("incident_clean_table", odd_data)
    expected = [
        (
            incident_id,
            time,
            reason,
            "fill" if reason is None else "test" if delivery == 6 else "train",
        )
        for incident_id, time, reason, delivery in collect_rows(
            cleaned.select([*result.columns[:3], "delivery_no"])
        )
    ]
    assert_same_rows(result.drop("predicted_reason"), expected)
    pdf = to_pandas(result)
    test = pdf[pdf.role == "test"]
    train_labels = pdf[pdf.role == "train"].reason
    assert pdf.predicted_reason.isin(train_labels).all()
    assert (test.predicted_reason != test.reason).sum() <= 0.85 * (
        test.reason != train_labels.mode()[0]
    ).sum()


@pytest.mark.parametrize(
    ("impute", "target"),
    [(impute_delays, "how_long_delayed"), (impute_reasons, "reason")],
)
def test_held_out_labels_do_not_leak_into_model(spark, odd_data, impute, target):
    raw = read_table(spark, odd_data, "incidents")
    corrupted = raw.withColumn(target, F.expr(f"IF(delivery_no = 6, '299', {target})"))
    expected, actual = (
        result.select("incident_id", result.columns[-1])
        for result in map(impute, (raw, corrupted))
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("impute", "only_answer"), [(impute_delays, 20.0), (impute_reasons, "Rain")]
)
def test_models_handle_single_row_and_empty_training_sets(spark, impute, only_answer):
    raw = incidents(
        spark,
        [
            {"reason": "Rain", "how_long_delayed": "20"},
            {"delivery_no": 2, "company": "unseen"},
        ],
    )
    assert_same_rows(
        [row[-2:] for row in collect_rows(impute(raw))],
        [("train", only_answer), ("fill", only_answer)],
    )
    assert [row[-2:] for row in collect_rows(impute(raw.where("delivery_no = 1")))] == [
        ("test", None)
    ]


@pytest.mark.parametrize(
    ("impute", "error", "baseline"),
    [
        (impute_delays, "abs({} - delay_minutes)", "median(delay_minutes)"),
        (impute_reasons, "int({} != reason)", "mode(reason)"),
    ],
)
def test_models_learn_high_cardinality_companies_and_reasons(
    spark, impute, error, baseline
):
    raw = spark.range(48_000).selectExpr(
        "id AS incident_id",
        "int(id div 8000) AS delivery_no",
        "'2023-01-02T07:00:00.0' AS occurred_on",
        "string(id % 4000) AS company",
        "string(pmod(hash(id % 4000), 300)) AS reason",
        "string(5 + pmod(xxhash64(id % 4000), 120)) AS how_long_delayed",
        *(f"string(NULL) AS {name}" for name in ("boro", "run_type", "riders")),
    )
    result = impute(raw)
    baseline_value = result.where("role = 'train'").selectExpr(baseline).first()[0]
    error_exprs = (
        f"avg({error.format(prediction)})"
        for prediction in (result.columns[-1], repr(baseline_value))
    )
    model_error, baseline_error = (
        result.where("role = 'test'").selectExpr(*error_exprs).first()
    )
    assert model_error <= 0.4 * baseline_error


def test_forecast_beats_daily_mean_baseline(spark, data_root):
    pdf = to_pandas(queries.boro_incident_forecast(spark, str(data_root / "sf0.01")))
    events = (
        run_sql_definition("incident_clean_table", data_root / "sf0.01")
        .to_pandas()
        .dropna(subset="boro")
    )
    daily_counts = pd.crosstab(events.event_day, events.boro).asfreq("D", fill_value=0)
    history = daily_counts[:-28]
    test = daily_counts[-28:]
    expected = [
        (boro, day.date(), count, float(history[boro].mean()))
        for boro in history.columns[history.any()]
        for day, count in test[boro].items()
    ]
    assert_same_rows(pdf.drop(columns="forecast").itertuples(index=False), expected)
    assert pdf.forecast.between(0, 1e6).all()
    assert ((pdf.forecast - pdf.events) ** 2).sum() <= 0.7 * (
        (pdf.baseline - pdf.events) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("history_days", "forecasts"), [(0, set()), (1, {3}), (21, {0, 3})]
)
def test_forecast_captures_weekly_seasonality_without_leakage(
    spark, history_days, forecasts
):
    monday = datetime(2023, 1, 2, tzinfo=timezone.utc)
    counts = {day: 3 for day in range(history_days) if day % 7 < 5} | {
        history_days: 50,
        history_days + 27: 50,
    }
    events = [
        ("A", monday + timedelta(days=day))
        for day, count in counts.items()
        for _ in range(count)
    ]
    pdf = to_pandas(
        backtest_forecast(
            spark.createDataFrame(events, "boro STRING, event_time TIMESTAMP")
        )
    )
    assert {round(forecast, 9) for forecast in pdf.forecast} == forecasts
    assert all(
        forecast > 0
        for day, forecast in zip(pdf.event_day, pdf.forecast)
        if date.weekday(day) < 5
    )


@pytest.mark.parametrize(
    ("first", "last"),
    [
        ("0001-01-01", "2023-01-02"),
        ("1582-10-10", "1582-11-10"),
        ("1582-10-10", "9999-12-31"),
    ],
)
def test_forecast_handles_calendar_edge_cases(spark, first, last):
    raw = incidents(
        spark,
        [{"boro": "A", "occurred_on": f"{day}T07:00:00.0"} for day in (first, last)],
    )
    first, last = date.fromisoformat(first), date.fromisoformat(last)
    expected = [
        ("A", last - timedelta(lag), int(lag == 0), 1 / ((last - first).days - 27))
        for lag in range(28)
    ]
    assert_same_rows(
        backtest_forecast(incident_events(raw, "boro")).drop("forecast"), expected
    )


def test_clusters_explain_route_profile_variance(spark, odd_data):
    routes = (
        to_pandas(queries.route_reason_clusters(spark, odd_data))
        .set_index("route_no")
        .sort_index()
    )
    events = run_sql_definition("incident_clean_table", odd_data).to_pandas()
    counts = pd.crosstab(events.route_no, events.reason)
    counts = counts[
        sorted(counts, key=lambda reason: (-counts[reason].sum(), reason))[:10]
    ]
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assert routes.events.to_dict() == counts.sum(axis=1).to_dict() and set(
        routes.cluster_no
    ) == {1, 2, 3, 4}
    centroids = profiles.groupby(routes.cluster_no).transform("mean")
    np.testing.assert_allclose(
        routes.distance, np.linalg.norm(profiles - centroids, axis=1), atol=1e-12
    )
    assert (routes.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_equal_profiles_share_a_cluster(spark):
    events = spark.createDataFrame(
        [("a", "Rain"), ("b", "Rain"), ("b", "Rain")] * 10,
        "route_no STRING, reason STRING",
    )
    assert_same_rows(cluster_routes(events), [("a", 10, 1, 0.0), ("b", 20, 1, 0.0)])


def test_intent_model_learns_from_unambiguous_texts(spark):
    rng = random.Random(4)
    train_rows = [
        {
            "reason": reason,
            "how_long_delayed": f"{round(median_minutes * rng.lognormvariate(0, 0.3))} min",
        }
        for reason, median_minutes in (("Traffic", 25), ("Breakdown", 110))
        for _ in range(200)
    ]
    expected = {
        "Traffic": {
            "20 to 30": 25,
            "20/30 min": 25,
            ".5 hrs": 30,
            "half an hour": 30,
            "20 min on highway": 20,
        },
        "Breakdown": {
            "1-2 hrs": 90,
            "2-3 HOURS": 150,
            "1 1/2 hrs": 90,
            "1:45": 105,
            "est 8:50 am": 110,
            "1,5 h": 90,
        },
    }
    correctly_parsed = [
        "20-30 min",
        "1/2 hr",
        "22.5 min",
        "est 7:25am",
        "unsure",
        "",
        None,
        "1/0",
        "9" * 400,
    ]
    test_rows = [
        {"reason": reason, "how_long_delayed": text}
        for reason in expected
        for text in expected[reason]
    ]
    test_rows += [
        {"reason": "Traffic", "how_long_delayed": text} for text in correctly_parsed
    ]
    proposals = propose_corrections(incidents(spark, train_rows + test_rows)).select(
        "how_long_delayed", "proposed_minutes"
    )
    assert_same_rows(
        proposals, [case for cases in expected.values() for case in cases.items()]
    )


@pytest.mark.parametrize(
    ("usual", "proposals"), [("3", []), ("150", [("range of hours", 150.0)])]
)
def test_ambiguous_text_is_resolved_by_context(spark, usual, proposals):
    raw = incidents(
        spark, [{"how_long_delayed": text} for text in [usual] * 20 + ["2-3"]]
    )
    assert_same_rows(
        propose_corrections(raw).select("reading", "proposed_minutes"), proposals
    )


def test_intent_query_generalizes_to_unseen_labelled_texts(spark, data_root, tmp_path):
    correctly_parsed = {
        "1 hour and 15 min": 75,
        "1 hr & 5 mins": 65,
        "10 min at depot plus 15 min en route": 25,
    }
    correctly_parsed |= {"15-20-25-30 min": 22.5}
    misparsed = {
        "rt 45 late 20 to 30 min": 25,
        "bus 7, about 40 minutes": 40,
        "15 or 20 or 25 or 30 min": 22.5,
    }
    labels = {
        **correctly_parsed,
        **misparsed,
        "1-2 hours": 90,
        "20 or 30": 25,
        "1 and 1/2 hours": 90,
        "stop 3 of 9: 1/2 hr": 30,
    }
    labelled = incidents(
        spark, [{"incident_id": -1, "how_long_delayed": text} for text in labels]
    )
    raw = read_table(spark, str(data_root / "sf0.001"), "incidents")
    raw.unionByName(labelled).write.parquet(str(tmp_path / "incidents.parquet"))
    proposals = to_pandas(queries.delay_text_intent_model(spark, str(tmp_path)))
    actual = proposals[proposals.incident_id == -1]
    assert (
        set(zip(actual.how_long_delayed, actual.proposed_minutes, strict=True))
        == labels.items() - correctly_parsed.items()
    )
    assert proposals.confidence.between(0, 1).all() and proposals.confidence.std() > 0.1
