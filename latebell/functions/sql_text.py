"""Helpers for Spark SQL expression strings, which take one JVM call to build instead of one per operator."""

import re


def literal(text: str) -> str:
    """Encode any text as a SQL string constant, independent of the session's escaping rules."""
    if re.fullmatch(r"[\w ,;|:.-]*", text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def identifier(name: str) -> str:
    """Quote any name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` inside `body`.

    Spark does not apply subexpression elimination inside lambdas, so without this an array that a lambda
    indexes would be rebuilt for each of its elements. Aggregating an empty array passes the initial value
    directly to the finish lambda.
    """
    return f"aggregate(array(), {value}, (bound, unused) -> bound, {name} -> {body})"
