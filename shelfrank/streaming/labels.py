"""Incrementally update relevance labels from searches and events that may arrive out of order.

A stream-stream join would keep every impression in state indefinitely, and send all impressions of
a hot (session, item) key to one task. State is instead stored in three tables: the labels, the
events seen so far, and a search-to-session mapping. Each is range-partitioned by its lookup key,
and a micro-batch reads and rewrites only the partitions that contain its keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.attribution import (
    EVENT_JOIN_KEYS,
    union_event_logs,
    with_labels,
)
from shelfrank.features.impressions import explode_results, filter_keyword_searches
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.storage.ranged import RangedTable, Ranges
from shelfrank.streaming.job import StreamJob

_LABELS_DDL = (
    "query_id bigint, position int, item_id bigint, session_id bigint, relevance int"
)
_EVENTS_DDL = "owner bigint, item_id bigint, kind string, timeframe bigint"
_SESSIONS_DDL = "query_id bigint, session_id bigint"
_EVENT_KEYS = ["owner", "item_id", "kind"]

# Partition rows with a null session by item, so that they don't all land in one partition.
_BY_SESSION = "coalesce(session_id, item_id)"
_BY_OWNER = "coalesce(owner, item_id)"


def impression_labels(
    searches: DataFrame,
    clicks: DataFrame,
    views: DataFrame,
    purchases: DataFrame,
    folder: str,
    ranges: Ranges = Ranges(),
) -> StreamJob:
    """Maintain the `relevance` label of every impression from the four input streams."""

    def make_table(name: str, ddl: str, keys: list[str], range_key: str) -> RangedTable:
        return RangedTable(
            searches.sparkSession, f"{folder}/{name}", ddl, keys, range_key, ranges
        )

    labels = make_table("table", _LABELS_DDL, ["query_id", "position"], _BY_SESSION)
    events = make_table("events", _EVENTS_DDL, _EVENT_KEYS, _BY_OWNER)
    sessions = make_table("sessions", _SESSIONS_DDL, ["query_id"], "query_id")

    def compute_initial_labels(new_searches: DataFrame) -> DataFrame:
        """Label new searches against stored events, since events can arrive before their search."""
        results = new_searches.select(
            "query_id", "session_id", "search_tokens", "result_items"
        )
        impressions = explode_results(results)
        lookup_keys = impressions.selectExpr(
            f"explode(array(query_id, {_BY_SESSION})) AS owner"
        )
        return with_labels(
            impressions,
            *_split_events_by_kind(
                events.read(parts=ranges.touched(lookup_keys, "owner"))
            ),
        )

    def read_affected_labels(version: int, new_events: DataFrame) -> DataFrame:
        """Read the stored labels from the partitions that the new events can affect."""
        new_clicks, *session_events = _split_events_by_kind(new_events)
        session_lookup = sessions.read(version, ranges.touched(new_clicks, "query_id"))
        keyed_events = union_all(
            [
                lookup_join(new_clicks, session_lookup, ["query_id"], "inner"),
                *session_events,
            ]
        )
        return labels.read(version, ranges.touched(keyed_events, _BY_SESSION))

    def process_batch(version: int, batch: DataFrame) -> None:
        batch.persist()
        try:
            new_searches = batch.filter("kind IS NULL")
            grouped_events = batch.filter("kind IS NOT NULL").groupBy(*_EVENT_KEYS)
            new_events = grouped_events.agg(F.min("timeframe").alias("timeframe"))
            sessions.upsert(version, new_searches)
            events.upsert(version, new_events)
            label_updates = _changed_labels(
                read_affected_labels(version, new_events), new_events
            )
            labels.upsert(
                version,
                union_all([compute_initial_labels(new_searches), label_updates]),
            )
        finally:
            batch.unpersist()

    input_stream = union_all(
        [filter_keyword_searches(searches), union_event_logs(clicks, views, purchases)]
    )
    return StreamJob(input_stream, folder, labels, process_batch)


def _changed_labels(stored_labels: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the labels changed by `new_events`.

    A label only ever transitions from 0 to 2 to 1, so earlier events need not be joined again.
    """
    non_final = stored_labels.filter("relevance != 1").withColumnRenamed(
        "relevance", "stored"
    )
    return with_labels(non_final, *_split_events_by_kind(new_events)).filter(
        "relevance NOT IN (0, stored)"
    )


def _split_events_by_kind(events: DataFrame) -> list[DataFrame]:
    """Split events into clicks, views and purchases, restoring each one's join key name."""
    return [
        events.filter(F.col("kind") == kind).withColumnRenamed("owner", join_key)
        for kind, join_key in EVENT_JOIN_KEYS.items()
    ]
