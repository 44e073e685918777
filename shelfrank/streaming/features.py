"""Streaming versions of the batch features. Input DataFrames are streams unless noted otherwise."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.attribution import QUERY_ITEM_KEYS, filter_to_shown_items
from shelfrank.features.items import count_item_events
from shelfrank.features.products import build_scoring_features
from shelfrank.features.searches import join_search_quality, compute_session_statistics
from shelfrank.features.terms import TERM_ITEM_KEYS
from shelfrank.operators.joins import union_all
from shelfrank.storage.ranged import Ranges
from shelfrank.storage.scratch import materialize, release
from shelfrank.storage.versioned import AppendTable, SumTable
from shelfrank.streaming.job import StreamJob, upsert_aggregate


def item_event_counts(
    views: DataFrame, clicks: DataFrame, purchases: DataFrame, folder: str
) -> StreamJob:
    """Count views, clicks and purchases per item."""
    return upsert_aggregate(
        count_item_events(views, clicks, purchases), ["item_id"], folder
    )


def session_features(searches: DataFrame, quality: DataFrame, folder: str) -> StreamJob:
    """Compute per-session statistics. `quality` is a static table. Session state never expires."""
    session_stats = compute_session_statistics(join_search_quality(searches, quality))
    return upsert_aggregate(session_stats, ["session_id"], folder)


def daily_item_viewers(views: DataFrame, folder: str) -> StreamJob:
    """Count views and exact distinct viewers per day and item; anonymous viewers count as one.

    State holds one small row per viewer instead of a set per item, which avoids skew on hot items.
    """
    group_keys = ["event_date", "item_id"]
    dated_views = views.filter("event_date IS NOT NULL")
    signed_in = dated_views.filter("user_id IS NOT NULL").selectExpr(
        *group_keys, "user_id AS new_viewer"
    )
    all_views = dated_views.selectExpr(*group_keys, "int(user_id IS NULL) AS anonymous")
    daily_counts = (
        union_all([all_views, _deduplicate_stream(signed_in)])
        .groupBy(*group_keys)
        .agg(
            F.count("anonymous").alias("n_views"),
            (F.count("new_viewer") + F.max("anonymous")).alias("unique_viewers"),
        )
    )
    return upsert_aggregate(daily_counts, group_keys, folder)


def pair_clicks(
    clicks: DataFrame, searches: DataFrame, folder: str, ranges: Ranges = Ranges()
) -> StreamJob:
    """Count distinct clicks on shown items per search string and item.

    `searches` is a static table. Each micro-batch reads only the query ID ranges that its clicks
    reference, and appends only its own counts, however they are distributed across the catalogue.
    """
    ddl = "search_tokens string, item_id bigint, n_clicks bigint"
    table = SumTable(clicks.sparkSession, f"{folder}/table", ddl, "n_clicks")

    def process_batch(version: int, new_clicks: DataFrame) -> None:
        # Pre-aggregate before the join, so repeated bot clicks become one row per search and item.
        # Materializing consumes the whole batch, which is required for the stream state to commit.
        counts = materialize(new_clicks.groupBy(*QUERY_ITEM_KEYS).count())
        shown = filter_to_shown_items(
            counts, searches.filter(ranges.covering(counts, "query_id"))
        )
        deltas = materialize(
            shown.groupBy(*TERM_ITEM_KEYS).agg(F.sum("count").alias("n_clicks"))
        )
        table.add(version, deltas)
        release(counts, deltas)

    return StreamJob(_deduplicate_stream(clicks), folder, table, process_batch)


def enriched_results(
    searches: DataFrame, products: DataFrame, folder: str
) -> StreamJob:
    """Compute scoring features for incoming search results. `products` is a static table."""
    table = AppendTable(
        searches.sparkSession,
        f"{folder}/table",
        "query_id bigint, position int, item_id bigint, "
        "rank_score double, jaccard double, relative_price double",
    )

    def process_batch(version: int, batch: DataFrame) -> None:
        table.write(version, build_scoring_features(batch, products))

    return StreamJob(searches, folder, table, process_batch)


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row on first arrival.

    Streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to
    one task. Deduplicating within each Arrow batch first leaves only a few to shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
