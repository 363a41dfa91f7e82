"""Infer the intended duration of delay texts that the rule-based parser misinterprets.

These texts are unlabelled, but most incidents report plain minutes, which are used to learn the expected delay
by reason, borough and company. A text pattern such as "9-9 h" allows several interpretations of each quantity.
The model selects the one with the highest likelihood across all incidents that use the pattern.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.functions.delay_text import is_blank_delay
from latebell.functions.labels import ascii_lower
from latebell.models.imputation import with_predicted_delay
from latebell.operators.cleaning import incident_events
from latebell.operators.columns import with_column_computed_once
from latebell.operators.delay_statistics import is_plausible
from latebell.settings import DAY_MILLIS, MINUTE_MILLIS
from latebell.workspace import checkpointed, prepare_lookup_table

_HOURS = r"(?:hours?|hrs?|h)(?![a-z])"
_MINUTES = r"(?:minutes?|mins?|mnts?|m)(?![a-z])"
_HALF = r"½|half(?: an?\b)?"
_ESTIMATE = r"\best(?:imated|\.)? *(?=\d+:)"
_PLAIN_MINUTES = rf"(?i)\A\d++(?:(?: ?- ?\d++)? ?{_MINUTES}\.?)?\z"

_AMOUNT = r"\d++(?:\.\d++)?+"
_TERM = rf"(?:{_AMOUNT}|{_HALF})(?: ?(?:[ap]m\b|{_HOURS}|{_MINUTES}))?"
_QUANTITY = rf"(?i)(?:{_ESTIMATE}|(?<![a-z])\.)?{_TERM}(?: *+(?:[-–/&+]|[:,.](?! )|to|or|and)? *+{_TERM})*+"

# Maps spelling variants of estimates, halves and units to their canonical forms.
_CANONICAL_SPELLINGS = {_ESTIMATE: "est ", _HALF: " 1/2", _HOURS: "h", _MINUTES: "m"}

_CLOCK_CYCLE = f"IF(shape RLIKE '[ap]m', {DAY_MILLIS}, {DAY_MILLIS // 2})"
_CLOCK_TIME = f"((a % 12 + IF(shape LIKE '%pm', 12, 0)) * 60 + b) * {MINUTE_MILLIS}"
_UNTIL_CLOCK_TIME = (
    f"floor(pmod({_CLOCK_TIME} - unix_millis(event_time), {_CLOCK_CYCLE}) / 1000) / 60"
)
_COMMA_NUMBER = "try_cast(concat(amounts[0], '.', amounts[1]) AS DOUBLE)"
_RANGE_SEPARATOR = "[-–/]|to|or"


class _Interpretation(NamedTuple):
    """An interpretation of a quantity's `amounts` a, b, c, ..., as SQL for its minimum and maximum minutes.

    It applies when the `shape` regex matches the quantity's shape: its text with each amount replaced by 9.
    """

    name: str
    shape: str
    least: str
    most: str | None = None


_ONE, _TWO, _MORE = (
    f"^(?=(?:[^9]*9){{{quantifier}}}[^9]*$)" for quantifier in ("1", "2", "3,")
)

_INTERPRETATIONS = (
    _Interpretation("minutes", _ONE, "a"),
    _Interpretation("hours", f"{_ONE}[^m]*$", "a * 60"),
    _Interpretation(
        "decimal of an hour", f"{_ONE}[.]", "a * 60 / pow(10, length(amounts[0]))"
    ),
    _Interpretation("range of minutes", f"{_TWO}.*({_RANGE_SEPARATOR})", "a", "b"),
    _Interpretation(
        "range of hours", f"{_TWO}[^m]*({_RANGE_SEPARATOR})[^m]*$", "a * 60", "b * 60"
    ),
    _Interpretation(
        "range from minutes to hours", f"{_TWO}.*({_RANGE_SEPARATOR}).*h", "a", "b * 60"
    ),
    _Interpretation("hours and minutes", f"{_TWO}.*9 ?[h:].*9", "a * 60 + b"),
    _Interpretation("minutes before a note", f"{_TWO}9 ?m[^hm]+$", "a"),
    _Interpretation("fraction of an hour", f"{_TWO}.*/.*h", "try_divide(a * 60, b)"),
    _Interpretation("minutes with a decimal comma", f"{_TWO}.*9,9", _COMMA_NUMBER),
    _Interpretation(
        "hours with a decimal comma", f"{_TWO}.*9,9[^m]*$", f"{_COMMA_NUMBER} * 60"
    ),
    _Interpretation("arrival time", f"{_TWO}.*9:9", _UNTIL_CLOCK_TIME),
    _Interpretation(
        "hours and a fraction",
        "^9(?: *h)?(?: |and|&)+9/9[^9]*$",
        "(a + try_divide(b, c)) * 60",
    ),
    _Interpretation(
        "span of minutes", f"{_MORE}[^h]*$", "array_min(values)", "array_max(values)"
    ),
    _Interpretation(
        "span of hours",
        f"{_MORE}[^m/]*$",
        "array_min(values) * 60",
        "array_max(values) * 60",
    ),
)
_RULE_BASED_INTERPRETATION = "as the rules read it"

# Model log minutes with a Student t distribution around the prediction. Its heavy tails make the fit robust to typos.
_LIKELIHOOD_SCALE = 0.5
_DEGREES_OF_FREEDOM = 4


def _log_likelihood_sql(minutes_sql: str) -> str:
    residual_sql = f"(ln(least(greatest({minutes_sql}, 0.1), 1e6)) - log_minutes) / {_LIKELIHOOD_SCALE}"
    return f"{-(_DEGREES_OF_FREEDOM + 1) / 2} * log1p(pow({residual_sql}, 2) / {_DEGREES_OF_FREEDOM})"


def _with_quantities(events_df: DataFrame) -> DataFrame:
    """Add the `quantities` extracted from each text and the `pattern` of their shapes. Drop rows with no quantities."""
    quantities = ascii_lower(
        F.array_join(
            F.regexp_extract_all("how_long_delayed", F.lit(_QUANTITY), 0), "; "
        )
    )
    for spelling, canonical_form in _CANONICAL_SPELLINGS.items():
        quantities = F.regexp_replace(quantities, spelling, canonical_form)
    quantities_df = with_column_computed_once(
        events_df, "quantities", quantities
    ).where("quantities != ''")
    return quantities_df.withColumn(
        "pattern", F.regexp_replace("quantities", _AMOUNT, "9")
    )


def _explode_interpretations(texts_df: DataFrame) -> DataFrame:
    """Return one row per quantity and interpretation (`reading`), with its `least` and `most` minutes and `fit` score.

    A bare number alongside a quantity with a unit is treated as unrelated, such as a route number. The rule-based
    parser sums all quantities in a text, so its result is also a candidate when a text has more than one.
    """
    interpretations = [
        f"""IF(shape RLIKE r'{shape}' AND (shape RLIKE '[hm:]' OR NOT pattern RLIKE '[hm:]'),
               named_struct('reading', '{name}', 'least', {min_sql}, 'most', {max_sql or min_sql}), NULL)"""
        for name, shape, min_sql, max_sql in _INTERPRETATIONS
    ]
    rule_based_sql = f"named_struct('reading', '{_RULE_BASED_INTERPRETATION}', 'least', rule_minutes, 'most', rule_minutes)"
    interpretations.append(f"IF(quantity_no = 1, {rule_based_sql}, NULL)")
    quantities_df = texts_df.selectExpr(
        "*", "posexplode(split(quantities, '; ')) AS (quantity_no, quantity)"
    )
    amounts_df = quantities_df.selectExpr(
        "*",
        f"regexp_replace(quantity, r'{_AMOUNT}', '9') AS shape",
        f"regexp_extract_all(quantity, r'{_AMOUNT}', 0) AS amounts",
    ).withColumn("values", F.col("amounts").cast("array<double>"))
    operands_df = amounts_df.withColumns(
        {name: F.get("values", index) for index, name in enumerate("abc")}
    )
    candidates_df = operands_df.selectExpr(
        *texts_df.columns, "quantity_no", f"inline(array({', '.join(interpretations)}))"
    )
    fit_sql = (
        f"({_log_likelihood_sql('least')} + {_log_likelihood_sql('most')}) / 2 AS fit"
    )
    return candidates_df.where("reading IS NOT NULL").selectExpr(
        "*", fit_sql, "(least + most) / 2 AS proposed_minutes"
    )


def _select_best_interpretations(candidates_df: DataFrame) -> DataFrame:
    """Select each pattern's quantity and interpretation with the best total fit. Ties prefer the rule-based result."""
    scores_df = candidates_df.groupBy("pattern", "quantity_no", "reading").agg(
        F.sum("fit").alias("fit")
    )
    sort_key_sql = f"struct(-round(fit, 6), reading != '{_RULE_BASED_INTERPRETATION}', quantity_no, reading)"
    best_df = (
        scores_df.where("fit IS NOT NULL")
        .groupBy("pattern")
        .agg(F.expr(f"min({sort_key_sql}) AS best"))
    )
    return best_df.select("pattern", "best.quantity_no", "best.reading")


def propose_corrections(raw_df: DataFrame) -> DataFrame:
    """Return one row per incident whose inferred delay is plausible and differs from the rule-based result.

    `confidence` compares the likelihoods of the proposed and rule-based minutes given the incident's expected delay.
    At 0.5 both are equally likely, and the correction is supported only by other incidents with the same pattern.
    """
    is_plain = F.col("how_long_delayed").rlike(_PLAIN_MINUTES)
    events_df = incident_events(raw_df.where(~is_blank_delay("how_long_delayed")))
    ambiguous_df = with_predicted_delay(
        events_df, is_plain & is_plausible("delay_minutes")
    ).where(~is_plain)
    incident_cols = ["incident_id", "event_time", "how_long_delayed", "pattern"]
    texts_df = _with_quantities(ambiguous_df).selectExpr(
        *incident_cols, "quantities", "log_minutes", "delay_minutes rule_minutes"
    )
    candidates_df = checkpointed(_explode_interpretations(texts_df).drop("quantities"))
    confidence_sql = (
        f"1 / (1 + exp({_log_likelihood_sql('rule_minutes')} - fit)) AS confidence"
    )
    return (
        candidates_df.where(
            is_plausible("least") & is_plausible("most") & F.expr("least <= most")
        )
        .where("rule_minutes IS NULL OR abs(proposed_minutes - rule_minutes) > 0.001")
        .join(
            prepare_lookup_table(_select_best_interpretations(candidates_df)),
            ["pattern", "quantity_no", "reading"],
        )
        .selectExpr(
            *incident_cols,
            "reading",
            "rule_minutes",
            "proposed_minutes",
            confidence_sql,
        )
    )
