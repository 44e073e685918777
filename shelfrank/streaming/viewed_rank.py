"""Incrementally update each item's viewed rank from searches and views arriving in any order.

An impression counts once its session has viewed the item, regardless of view count or order. State
is therefore one row per session and item, holding its impression sums and a viewed flag. The first
view adds the pending sums to the item's totals, and later impressions are added directly. Each
result list is exploded only once, and item means are never recomputed from scratch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.attribution import SESSION_ITEM_KEYS
from shelfrank.features.impressions import explode_results, filter_keyword_searches
from shelfrank.functions.numbers import or_zero
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.storage.ranged import RangedTable, Ranges
from shelfrank.storage.scratch import materialize, scratch_scope
from shelfrank.storage.versioned import SumTable
from shelfrank.streaming.job import StreamJob

_SUM_COLUMNS = ("impressions", "scored", "score_sum")
_SUMS_DDL = "item_id bigint, impressions bigint, scored bigint, score_sum double"
_VISITS_DDL = f"session_id bigint, {_SUMS_DDL}, viewed boolean"

# Partition rows with a null session by item, so that they don't all land in one partition.
_SESSION_KEY_EXPR = "coalesce(session_id, item_id)"


def viewed_rank_sums(
    searches: DataFrame, views: DataFrame, folder: str, ranges: Ranges = Ranges()
) -> StreamJob:
    """Maintain each item's viewed `impressions`, how many are `scored`, and their `score_sum`.

    Session matching is null-safe and duplicate views have no effect, but each search must be
    delivered only once. A micro-batch reads and rewrites only the `ranges` that contain its
    sessions, and appends only its deltas to the item totals.
    """
    spark = searches.sparkSession
    visits = RangedTable(
        spark,
        f"{folder}/visits",
        _VISITS_DDL,
        SESSION_ITEM_KEYS,
        _SESSION_KEY_EXPR,
        ranges,
    )
    totals = SumTable(spark, f"{folder}/table", _SUMS_DDL, *_SUM_COLUMNS)

    def process_batch(version: int, batch: DataFrame) -> None:
        with scratch_scope():
            batch_sums = materialize(_visit_sums(batch))
            stored_state = visits.read(
                version, ranges.touched(batch_sums, _SESSION_KEY_EXPR)
            )
            changes = materialize(_changes(batch_sums, stored_state))
            visits.upsert(version, changes)
            totals.add(
                version,
                changes.filter("gain.impressions > 0").select("item_id", "gain.*"),
            )

    results = filter_keyword_searches(searches).select(
        "query_id", "session_id", "search_tokens", "result_items"
    )
    return StreamJob(
        union_all([results, views.select(*SESSION_ITEM_KEYS)]),
        folder,
        totals,
        process_batch,
    )


def viewed_rank_from_sums(sums: DataFrame) -> DataFrame:
    """Convert `viewed_rank_sums` output to the schema of `features.items.compute_viewed_rank`."""
    return sums.select(
        "item_id",
        F.col("impressions").alias("viewed_impressions"),
        F.try_divide("score_sum", "scored").alias("item_viewed_rank"),
    )


def _visit_sums(batch: DataFrame) -> DataFrame:
    """Aggregate to one row per session and item, collapsing repeated bot impressions and views."""
    impressions = explode_results(batch.drop("item_id"))
    views = batch.filter("item_id IS NOT NULL").select(*SESSION_ITEM_KEYS)
    return (
        union_all([impressions, views])
        .groupBy(*SESSION_ITEM_KEYS)
        .agg(
            F.count("position").alias("impressions"),
            F.count("rank_score").alias("scored"),
            or_zero(F.sum("rank_score")).alias("score_sum"),
            F.bool_or(F.isnull("position")).alias("viewed"),
        )
    )


def _changes(batch_sums: DataFrame, stored_state: DataFrame) -> DataFrame:
    """Return the new state of each changed visit, with the delta to its item's sums as `gain`."""
    previous = stored_state.select(
        *SESSION_ITEM_KEYS, F.struct(*_SUM_COLUMNS, "viewed").alias("before")
    )
    was_viewed = F.expr("before.viewed IS TRUE")
    new_sums = [
        (F.col(name) + or_zero(f"before.{name}")).alias(name) for name in _SUM_COLUMNS
    ]
    delta = F.when(was_viewed, F.struct(*_SUM_COLUMNS)).when(
        F.col("viewed"), F.struct(*new_sums)
    )
    is_viewed = (was_viewed | F.col("viewed")).alias("viewed")
    return (
        lookup_join(batch_sums, previous, SESSION_ITEM_KEYS)
        .filter(~was_viewed | (F.col("impressions") > 0))
        .select(*SESSION_ITEM_KEYS, *new_sums, is_viewed, delta.alias("gain"))
    )
