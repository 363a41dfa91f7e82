"""Parse free-text delays, such as "25 mins", "1/2 hr", "10-15" or "est 7:45am", into minutes.

The rules are deliberately fixed, because published reports depend on them:

* Text with both ":" and "est" is an estimated arrival: the delay runs from the event to that time's next occurrence.
* Otherwise each number counts as minutes, or as hours if an "h" comes before the next number.
* The numbers are summed, or averaged if the text contains "-" or "/". Text with no number parses to 0.

Some inputs are misparsed ("2-3 hrs" is 91 minutes); `latebell.models.delay_intent` proposes corrections.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latebell.functions.labels import ascii_lower, null_to_empty
from latebell.functions.sql_text import let
from latebell.settings import DAY_MILLIS, DEFAULT_RULES, MINUTE_MILLIS, DelayRules

_NUMBER = r"\d++(?:[./]\d++)*+"
_NUMBER_THROUGH_HOUR_MARK = rf"{_NUMBER}(?:[^\dhH]*+[hH])?+"
_WHOLE_MINUTES = r"\A\d{1,9}+[^\dhH:]*+\z"
_RANGE_OF_MINUTES = r"\A(\d{1,9}+) ?- ?(\d{1,9}+)[^\dhH:]*+\z"
_ARRIVAL_TIME_PATTERN = r"(?i)\A[^\dm]*+(0?[1-9]|1[0-2]):([0-5]?\d)([ap])m"


def _is_arrival_sql(text: str) -> str:
    return f"contains({text}, ':') AND {text} RLIKE '(?i)est'"


def _arrival_minute_of_day_sql(text: str) -> str:
    hour, minute, am_pm = (
        f"regexp_extract({text}, r'{_ARRIVAL_TIME_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return f"""CASE WHEN {text} RLIKE r'{_ARRIVAL_TIME_PATTERN}'
                    THEN (int({hour}) % 12 + IF({am_pm} IN ('p', 'P'), 12, 0)) * 60 + int({minute}) END"""


def _minutes_until_arrival_sql(text: str, event_time: str) -> str:
    wait_millis = f"pmod({_arrival_minute_of_day_sql(text)} * {MINUTE_MILLIS}L - unix_millis({event_time}), {DAY_MILLIS})"
    return f"({wait_millis} div 1000) / 60D"


def _duration_minutes_sql(text: str) -> str:
    amount = let(
        "digits",
        f"regexp_extract(term, r'{_NUMBER}', 0)",
        r"""CASE WHEN NOT contains(digits, '/') THEN try_cast(digits AS DOUBLE)
                 WHEN digits RLIKE r'\A\d++/\d++\z'
                 THEN try_divide(double(split_part(digits, '/', 1)), double(split_part(digits, '/', 2))) END""",
    )
    minutes_per_unit = "IF(endswith(term, 'h') OR endswith(term, 'H'), 60, 1)"
    divisor = f"IF(contains({text}, '-') OR contains({text}, '/'), greatest(seen.terms, 1), 1)"
    return f"""aggregate(
        regexp_extract_all({text}, r'{_NUMBER_THROUGH_HOUR_MARK}', 0),
        named_struct('total', 0D, 'terms', 0),
        (seen, term) -> named_struct('total', seen.total + {amount} * {minutes_per_unit}, 'terms', seen.terms + 1),
        seen -> CASE WHEN seen.total < double('inf') THEN seen.total / {divisor} END)"""


def is_blank_delay(text: str) -> Column:
    """Return whether no delay was reported: null, empty or exactly "0". "00" and "0 min" are reported zero delays."""
    return F.expr(f"{text} IS NULL OR {text} IN ('', '0')")


def is_arrival_estimate(text: str) -> Column:
    return F.expr(f"{text} IS NOT NULL AND {_is_arrival_sql(text)}")


def arrival_clock(text: str) -> Column:
    """Return the estimated arrival as 24-hour `HH:mm`; null unless the first digits match `h:mm` plus `am` or `pm`."""
    formatted_time = "CASE WHEN due IS NOT NULL THEN format_string('%02d:%02d', due div 60, due % 60) END"
    return F.expr(let("due", _arrival_minute_of_day_sql(text), formatted_time))


def parse_delay_minutes(
    text: str, event_time: str, rules: DelayRules = DEFAULT_RULES
) -> Column:
    """Parse delay text into minutes. Return null for unparsable text and 0 for blank text."""
    arrival_delay = (
        _minutes_until_arrival_sql(text, event_time) if rules.read_arrivals else "NULL"
    )
    low, high = (
        f"int(regexp_extract({text}, r'{_RANGE_OF_MINUTES}', {group}))"
        for group in (1, 2)
    )
    # 90% of values are blank, whole minutes or a minute range. Fast paths let them skip the general parser.
    minutes = F.expr(rf"""CASE WHEN {text} IS NULL OR {text} = '' THEN 0D
                  WHEN {text} RLIKE r'{_WHOLE_MINUTES}' THEN int(regexp_extract({text}, r'\d+', 0))
                  WHEN {text} RLIKE r'{_RANGE_OF_MINUTES}' THEN ({low} + {high}) / 2D
                  WHEN {_is_arrival_sql(text)} THEN {arrival_delay}
                  ELSE {_duration_minutes_sql(text)} END""")
    return minutes.cast("float").cast("double") if rules.single_precision else minutes


def parse_reportable_minutes(
    text: str, event_time: str, rules: DelayRules = DEFAULT_RULES
) -> Column:
    """Parse minutes for reporting: like `parse_delay_minutes`, but null for blank text if `rules.skip_blank` is set."""
    minutes = parse_delay_minutes(text, event_time, rules)
    return F.when(~is_blank_delay(text), minutes) if rules.skip_blank else minutes


def text_pattern(text: str) -> Column:
    """Lowercase the text and replace each run of digits with "9", so "10-15 MIN" becomes "9-9 min"."""
    return F.regexp_replace(ascii_lower(null_to_empty(text)), r"\d+", "9")
