"""Link incidents that occur on the same bus or route within minutes of each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latebell.operators.components import connected_components
from latebell.operators.sessions import aggregate_slot_spans, time_slot
from latebell.settings import MINUTE_MILLIS
from latebell.workspace import prepare_lookup_table, stored

_LINK_KEYS = ["is_bus", "carrier"]


def _build_edges(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Link each event to the anchors of its bus session and route session, giving at most two edges per event.

    A session's anchor is the smallest incident id in its first time slot.
    """
    keyed_events = events.selectExpr(
        "incident_id",
        "event_time",
        "stack(2, true, bus_no, false, route_no) AS (is_bus, carrier)",
    ).where("carrier IS NOT NULL")
    agg_exprs = (
        "min(incident_id) AS low_id",
        "max(incident_id) AS high_id",
        "count(*) > 2 AS crowded",
    )
    slots = aggregate_slot_spans(
        keyed_events, _LINK_KEYS, gap_minutes, *map(F.expr, agg_exprs)
    )
    slot_window = Window.partitionBy(*_LINK_KEYS).orderBy("slot")
    slot_gap_millis = F.unix_millis("started_at") - F.unix_millis(
        F.lag("ended_at").over(slot_window)
    )
    session_start_id = F.expr(
        f"IF(pause <= {gap_minutes * MINUTE_MILLIS}, NULL, low_id)"
    )
    anchor = F.last(session_start_id, ignorenulls=True).over(
        slot_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sessionized = (
        slots.withColumn("pause", slot_gap_millis)
        .withColumn("anchor", anchor)
        .drop("pause", "started_at", "ended_at")
    )
    linked = stored(
        sessionized.where("low_id != anchor OR high_id != anchor"), "linked-slots"
    )
    min_max_edges = linked.selectExpr(
        "anchor AS a", "explode(array(low_id, high_id)) AS b"
    )
    # Only the few slots that may contain an id between `low_id` and `high_id` are joined back to their events.
    dense_slots = prepare_lookup_table(
        linked.where("crowded AND low_id != high_id").select(
            *_LINK_KEYS, "slot", "anchor"
        )
    )
    dense_slot_events = keyed_events.select("*", time_slot(gap_minutes)).join(
        dense_slots, [*_LINK_KEYS, "slot"]
    )
    return (
        min_max_edges.union(dense_slot_events.select("anchor", "incident_id"))
        .where("a != b")
        .distinct()
    )


def find_linked_groups(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group transitively linked incidents. Return each incident id with its group's smallest id, size and time span."""
    events = stored(
        events.select("incident_id", "event_time", "bus_no", "route_no"), "events"
    )
    components = connected_components(_build_edges(events, gap_minutes))
    incidents = stored(
        events.groupBy("incident_id")
        .agg(
            F.expr("min(event_time) AS started_at"),
            F.expr("max(event_time) AS ended_at"),
        )
        .join(
            components.withColumnRenamed("node", "incident_id"), "incident_id", "left"
        ),
        "labelled-incidents",
    )
    linked = incidents.where("component IS NOT NULL")
    groups = linked.groupBy("component").agg(
        F.expr("min(incident_id) AS group_id"),
        F.expr("count(*) AS group_size"),
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
    )
    members = (
        linked.select("incident_id", "component")
        .join(prepare_lookup_table(groups), "component")
        .drop("component")
    )
    singletons = incidents.where("component IS NULL").selectExpr(
        "incident_id",
        "incident_id AS group_id",
        "1L AS group_size",
        "started_at",
        "ended_at",
    )
    return singletons.unionByName(members)
