"""Tables updated incrementally from deliveries of the incident export, in which later rows amend earlier ones.

Each delivery is committed with its delivery number as the table version, so an interrupted job resumes
where it left off and no delivery is applied twice. A backlog is batched to share scans of the input and the
table: each delivery's changes are derived from the preceding deliveries, each reduced to one row per incident.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from latebell.functions.times import window_start
from latebell.operators.cleaning import (
    ACCEPTED,
    with_clean_labels,
    with_validation_status,
)
from latebell.operators.windows import collect_day_ranges, overlaps_sql
from latebell.settings import DAILY, Grid
from latebell.sources.keyed_table import VERSION_COLUMN, KeyedTable
from latebell.workspace import prepare_lookup_table

DELIVERIES_PER_PASS = 16

# Within a delivery, an incident's current row is the maximum by these raw string columns, compared in this order.
_PRECEDENCE_COLUMNS = (
    "created_on",
    "occurred_on",
    "boro",
    "reason",
    "how_long_delayed",
)

_CONTRIBUTION_SCHEMA = (
    "STRUCT<window_start: TIMESTAMP, boro: STRING, delay_minutes: DOUBLE>"
)
_ENTRY_WINDOW_COLUMNS = ("withdrawn.window_start", "added.window_start")


def _collect_delivery_numbers(raw_df: DataFrame) -> list[int]:
    return [
        row.delivery_no for row in raw_df.select("delivery_no").distinct().collect()
    ]


def _iter_pending_batches(
    deliveries: Sequence[int], table: KeyedTable, batch_size: int
) -> Iterator[list[int]]:
    """Yield batches of the deliveries not yet committed to `table`, oldest first."""
    pending = sorted(set(deliveries) - set(table.versions()))
    for start in range(0, len(pending), batch_size):
        yield pending[start : start + batch_size]


def _delivery_range_predicate(deliveries: Sequence[int]) -> str:
    return f"delivery_no BETWEEN {deliveries[0]} AND {deliveries[-1]}"


def _get_latest_per_delivery(raw_df: DataFrame) -> DataFrame:
    precedence_fields = ", ".join(
        f"coalesce({name}, '') AS {name}" for name in _PRECEDENCE_COLUMNS
    )
    return (
        raw_df.groupBy("incident_id", "delivery_no")
        .agg(
            F.expr(f"max(struct({precedence_fields})) AS latest"),
            F.expr("count(*) AS versions"),
        )
        .selectExpr("incident_id", "delivery_no", "latest.*", "versions")
    )


def _incident_history_window() -> WindowSpec:
    return Window.partitionBy("incident_id").orderBy("delivery_no")


def _upsert_deliveries(
    table: KeyedTable,
    deliveries: list[int],
    updates_df: DataFrame,
    delete_where: str = "false",
) -> None:
    versioned_df = updates_df.where(_delivery_range_predicate(deliveries)).withColumn(
        VERSION_COLUMN, F.col("delivery_no")
    )
    table.upsert_each(deliveries, versioned_df, delete_where)


class CurrentIncidents:
    """Current-state table with one row per incident: its latest raw record, first delivery and version count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        string_columns_ddl = ", ".join(f"{name} STRING" for name in _PRECEDENCE_COLUMNS)
        schema = f"incident_id BIGINT, delivery_no INT, {string_columns_ddl}, first_delivery INT, versions BIGINT"
        self._table = KeyedTable(spark, path, schema, ["incident_id"])

    def merge(self, raw_df: DataFrame, batch_size: int = DELIVERIES_PER_PASS) -> None:
        """Upsert each delivery in `raw_df` that has not been applied yet."""
        for deliveries in _iter_pending_batches(
            _collect_delivery_numbers(raw_df), self._table, batch_size
        ):
            incoming_df = raw_df.where(_delivery_range_predicate(deliveries))
            existing_df = self._table.lookup(incoming_df.select("incident_id"))
            combined_df = (
                _get_latest_per_delivery(incoming_df)
                .selectExpr("*", "delivery_no AS first_delivery")
                .unionByName(existing_df)
            )
            history_window = _incident_history_window()
            running_aggregates = {
                "first_delivery": F.min("first_delivery").over(history_window),
                "versions": F.sum("versions").over(history_window),
            }
            _upsert_deliveries(
                self._table, deliveries, combined_df.withColumns(running_aggregates)
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given delivery."""
        return self._table.read(before)


def _signed_entries(ledger_df: DataFrame) -> DataFrame:
    signed_df = ledger_df.selectExpr(
        "delivery_no", "stack(2, added, 1, withdrawn, -1) AS (entry, sign)"
    )
    return signed_df.where("entry IS NOT NULL").select("delivery_no", "entry.*", "sign")


class AmendedAverages:
    """Average delay per window and borough, counting only the latest version of each incident.

    A ledger records the contribution each delivery adds for an incident (`added`) and the one it retracts
    (`withdrawn`). Equal delays cancel by count rather than by subtracting minutes, so retracting an extreme
    outlier leaves no floating-point error.
    """

    def __init__(self, spark: SparkSession, path: str, grid: Grid = DAILY) -> None:
        self._grid = grid
        ledger_schema = f"incident_id BIGINT, delivery_no INT, added {_CONTRIBUTION_SCHEMA}, withdrawn {_CONTRIBUTION_SCHEMA}"
        self._ledger = KeyedTable(
            spark,
            f"{path}/ledger",
            ledger_schema,
            ["incident_id"],
            snapshot_every=None,
            sorted_by=_ENTRY_WINDOW_COLUMNS,
        )
        averages_schema = (
            "window_start TIMESTAMP, boro STRING, incidents BIGINT, avg_delay DOUBLE"
        )
        self._averages = KeyedTable(
            spark, f"{path}/averages", averages_schema, ["window_start", "boro"]
        )

    def refresh(self, raw_df: DataFrame, batch_size: int = DELIVERIES_PER_PASS) -> None:
        """Apply each pending delivery in `raw_df`, inserting, updating and deleting the affected rows."""
        for deliveries in _iter_pending_batches(
            _collect_delivery_numbers(raw_df), self._ledger, batch_size
        ):
            self._book(raw_df.where(_delivery_range_predicate(deliveries)), deliveries)
        for deliveries in _iter_pending_batches(
            self._ledger.versions(), self._averages, batch_size
        ):
            self._revise(deliveries)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current averages, or their snapshot before the given delivery."""
        return self._averages.read(before)

    def _book(self, incoming_df: DataFrame, deliveries: list[int]) -> None:
        latest_df = with_clean_labels(
            with_validation_status(_get_latest_per_delivery(incoming_df))
        )
        added_df = latest_df.withColumn(
            "window_start", window_start("event_time", self._grid)
        ).selectExpr(
            "incident_id",
            "delivery_no",
            f"IF(delay_verdict = '{ACCEPTED}', struct(window_start, boro, delay_minutes), NULL) AS added",
        )
        entries_df = added_df.unionByName(
            self._ledger.lookup(incoming_df.select("incident_id")).drop("withdrawn")
        )
        previous_contribution = F.lag("added").over(_incident_history_window())
        _upsert_deliveries(
            self._ledger,
            deliveries,
            entries_df.withColumn("withdrawn", previous_contribution),
        )

    def _entries_behind(self, deliveries: list[int]) -> DataFrame:
        """Return all signed ledger entries for the windows and boroughs affected by these deliveries."""
        batch_entries_df = _signed_entries(self._ledger.history(deliveries))
        if deliveries == self._ledger.versions():
            return batch_entries_df
        affected_keys_df = prepare_lookup_table(
            batch_entries_df.select("window_start", "boro").distinct()
        )
        day_ranges = collect_day_ranges(affected_keys_df, "window_start")
        candidates_df = self._ledger.history().where(
            " OR ".join(
                overlaps_sql(column, column, day_ranges)
                for column in _ENTRY_WINDOW_COLUMNS
            )
        )
        return _signed_entries(candidates_df).join(
            affected_keys_df, affected_keys_df.columns, "left_semi"
        )

    def _revise(self, deliveries: list[int]) -> None:
        effective_delivery = F.expr(
            f"greatest(delivery_no, {deliveries[0] - 1}) AS booked_in"
        )
        count_deltas_df = (
            self._entries_behind(deliveries)
            .groupBy("window_start", "boro", "delay_minutes", effective_delivery)
            .agg(F.expr("sum(sign) AS incidents"))
        )
        cumulative_counts_df = (
            count_deltas_df.withColumn("delivery_no", F.explode(F.lit(deliveries)))
            .where("booked_in <= delivery_no")
            .groupBy("delivery_no", "window_start", "boro", "delay_minutes")
            .agg(
                F.expr("sum(incidents) AS incidents"),
                F.expr("bool_or(booked_in = delivery_no) AS affected"),
            )
        )
        averages_df = cumulative_counts_df.groupBy(
            "delivery_no", "window_start", "boro"
        ).agg(
            F.expr("sum(incidents) AS incidents"),
            F.expr(
                "try_divide(sum(delay_minutes * incidents), sum(incidents)) AS avg_delay"
            ),
            F.expr("bool_or(affected) AS affected"),
        )
        _upsert_deliveries(
            self._averages,
            deliveries,
            averages_df.where("affected"),
            delete_where="incidents = 0",
        )
