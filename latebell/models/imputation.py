"""Impute an incident's delay or reason from its other fields.

Both models train on weighted examples, one per distinct combination of feature values, so the incidents
are read once for training. All feature values and reasons are included, with no minimum frequency.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.models.features import tokens, with_train_test_split
from latebell.operators.cleaning import incident_events
from latebell.operators.delay_statistics import (
    MAX_PLAUSIBLE_MINUTES,
    MIN_PLAUSIBLE_MINUTES,
    is_plausible,
)
from latebell.operators.ordered import PRECEDING_ROWS_FRAME
from latebell.workspace import checkpointed, prepare_lookup_table

_DELAY_FIELDS = ("reason", "boro", "company", "run_type", "afternoon")
# Ordered from most to least predictive of the reason.
_REASON_FIELDS = ("company", "delay", "riders", "run_type", "afternoon")

# Prior strength: each feature value's effect is shrunk as if this many extra rows had shown no effect.
_PRIOR_ROWS = 4
# Hash buckets per distinct feature value, enough to keep collisions rare.
_BUCKETS_PER_VALUE = 64


def with_predicted_delay(events: DataFrame, is_training_row: Column) -> DataFrame:
    """Add `log_minutes`, the predicted log delay, or null if there are no training rows.

    Uses ridge regression on hashed features. Reason and borough have a multiplicative effect on the delay,
    and on a log scale the fitted value is close to the median, which keeps the absolute error low.
    """
    events = events.select("*", tokens(_DELAY_FIELDS))
    label = F.avg(F.ln("delay_minutes")).alias("label")
    examples = checkpointed(
        events.where(is_training_row)
        .groupBy("tokens")
        .agg(F.count("*").alias("weight"), label)
    )
    token_weights = examples.selectExpr("weight", "explode(tokens) AS token")
    row_count, vocab_size = token_weights.selectExpr(
        f"sum(weight) div {len(_DELAY_FIELDS)}", "approx_count_distinct(token)"
    ).first()
    if not row_count:
        return events.withColumn("log_minutes", F.expr("double(NULL)"))
    hasher = HashingTF(
        numFeatures=_BUCKETS_PER_VALUE * vocab_size,
        inputCol="tokens",
        outputCol="features",
    )
    regression = LinearRegression(
        weightCol="weight",
        predictionCol="log_minutes",
        regParam=_PRIOR_ROWS / row_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-3,
    )
    return (
        regression.fit(hasher.transform(examples))
        .transform(hasher.transform(events))
        .drop("features")
    )


def impute_delays(raw: DataFrame) -> DataFrame:
    """Predict each incident's delay in minutes. Blank, unparsable and implausible delays have the role "fill"."""
    events = with_train_test_split(
        incident_events(raw), raw, is_plausible("delay_minutes")
    )
    clamped = f"least(greatest(exp(log_minutes), {MIN_PLAUSIBLE_MINUTES}), {MAX_PLAUSIBLE_MINUTES})"
    return with_predicted_delay(events, F.expr("role = 'train'")).selectExpr(
        "incident_id",
        "event_time",
        "delay_minutes",
        "role",
        f"IF(log_minutes IS NULL, NULL, {clamped}) AS predicted_minutes",
    )


def _explode_contexts(cases: DataFrame) -> DataFrame:
    """Explode each case into one row per token prefix, from empty to full. `context` hashes the first `depth` tokens."""
    contexts = ", ".join(
        f"xxhash64(slice(tokens, 1, {depth}))"
        for depth in range(len(_REASON_FIELDS) + 1)
    )
    return cases.selectExpr(
        "*",
        "xxhash64(tokens) AS case_id",
        f"posexplode(array({contexts})) AS (depth, context)",
    )


def _predict_most_likely_reasons(cases: DataFrame) -> DataFrame:
    """Return `case_id, predicted_reason`, given the training count (`weight`) of each `tokens, reason` pair.

    A reason's probability in a context is its relative frequency, smoothed towards its probability in the parent
    context. Up to a per-case constant factor, this is a weighted sum of its counts in the case's contexts.
    The most likely reason therefore ranks first in one of them, which avoids cross joining cases and reasons.
    """
    observed = _explode_contexts(cases.where("weight > 0")).drop("tokens")
    counts = checkpointed(
        observed.groupBy("context", "reason").agg(F.sum("weight").alias("times"))
    )
    context_sizes = checkpointed(
        counts.groupBy("context").agg(F.sum("times").alias("size"))
    )
    depth_window = "PARTITION BY case_id, reason ORDER BY depth"
    context_weight = F.expr(
        f"exp(coalesce(sum(log1p(size / {_PRIOR_ROWS})) OVER ({depth_window} {PRECEDING_ROWS_FRAME}), 0))"
    )
    weighted = (
        observed.join(counts, ["context", "reason"])
        .join(context_sizes, "context")
        .withColumn("worth", context_weight)
    )
    scored = weighted.withColumn(
        "standing", F.expr(f"struct(-sum(times * worth) OVER ({depth_window}), reason)")
    )
    top_reasons = checkpointed(
        scored.groupBy("context").agg(F.min("standing").alias("standing"))
    )
    candidates = _explode_contexts(cases.select("tokens").distinct()).join(
        top_reasons, "context"
    )
    return candidates.groupBy("case_id").agg(
        F.min("standing")["reason"].alias("predicted_reason")
    )


def impute_reasons(raw: DataFrame) -> DataFrame:
    """Predict each incident's reason from the most similar incidents. Rows with no reason have the role "fill"."""
    events = with_train_test_split(
        incident_events(raw), raw, F.isnotnull("reason")
    ).select("*", tokens(_REASON_FIELDS))
    cases = checkpointed(
        events.groupBy("tokens", "reason").agg(
            F.expr("count_if(role = 'train') AS weight")
        )
    )
    reason_lookup = prepare_lookup_table(_predict_most_likely_reasons(cases))
    predicted = events.withColumn("case_id", F.xxhash64("tokens")).join(
        reason_lookup, "case_id", "left"
    )
    return predicted.select(
        "incident_id", "event_time", "reason", "role", "predicted_reason"
    )
