"""Crediting clicks, views and purchases to the impressions and searches that led to them.

A click names its search. A view or a purchase only names its session, so it counts for every
impression of its item in that session, even a later one; a null session matches a null session.
Logs are aggregated before they are joined, so events never add rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.impressions import (
    explode_parsed_lists,
    explode_results,
    filter_keyword_searches,
    parse_result_lists,
)
from shelfrank.functions.labels import judgment, relevance
from shelfrank.functions.results import parse_result_ids
from shelfrank.operators.expand import repeat_rows
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.operators.ordered import with_previous

QUERY_ITEM_KEYS = ["query_id", "item_id"]
SESSION_ITEM_KEYS = ["session_id", "item_id"]

# The column that ties each kind of event to an impression, besides the item.
EVENT_JOIN_KEYS = {"click": "query_id", "view": "session_id", "purchase": "session_id"}

EVENT_FLAGS = {"click": "clicked", "view": "viewed", "purchase": "purchased"}

_ITEM_BIT_EXPR = "shiftleft(1L, pmod(hash(item_id), 64))"


def with_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add `n_clicks`, the first `click_time`, `mean_click_time` and the flag `clicked`."""
    summary = _aggregate_events({"click": clicks}, QUERY_ITEM_KEYS)
    return _with_event_flags(
        impressions.join(summary, QUERY_ITEM_KEYS, "left"), ["click"]
    )


def build_impressions_with_clicks(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """`expand_results` with the columns of `with_clicks`, without shuffling the impressions.

    Each search meets its clicks while its list is still one row. Only clicks on listed items are
    gathered, so the list bounds them.
    """
    summary = _aggregate_events({"click": clicks}, QUERY_ITEM_KEYS)
    return _with_event_flags(_explode_with_summary(searches, summary), ["click"])


def with_session_events(
    impressions: DataFrame,
    views: DataFrame | None = None,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """Add `n_views`, `view_time`, `mean_view_time` and `viewed`, and the like for purchases.

    Either log may be left out. Both together cost the impressions only one join.
    """
    given = {"view": views, "purchase": purchases}
    logs = {kind: log for kind, log in given.items() if log is not None}
    summary = _aggregate_events(logs, SESSION_ITEM_KEYS)
    return _with_event_flags(
        lookup_join(impressions, summary, SESSION_ITEM_KEYS), list(logs)
    )


def find_impressions_with_event(searches: DataFrame, events: DataFrame) -> DataFrame:
    """Those rows of `expand_results` whose session has one of the `events` on their item."""
    visits = events.select(*SESSION_ITEM_KEYS).distinct()
    return lookup_join(
        prefilter_impressions(searches, events), visits, SESSION_ITEM_KEYS, "left_semi"
    )


def prefilter_impressions(searches: DataFrame, events: DataFrame) -> DataFrame:
    """All `impressions_with_event` and a few more, found without shuffling any impression.

    Each item sets one of 64 bits in its session's signature, which meets the lists before they
    are expanded. An impression whose bit is not set has no event, and most sessions set few bits.
    """
    shown = explode_results(_join_session_signatures(searches, events))
    return shown.filter(f"{_ITEM_BIT_EXPR} & _signature != 0").drop("_signature")


def build_judged_impressions(
    searches: DataFrame, clicks: DataFrame, purchases: DataFrame
) -> DataFrame:
    """The impressions with their clicks, their purchases and the evaluation label `judgment`."""
    return _attribute_events(searches, clicks, {"purchase": purchases}).withColumn(
        "judgment", judgment()
    )


def build_labelled_impressions(
    searches: DataFrame, clicks: DataFrame, views: DataFrame, purchases: DataFrame
) -> DataFrame:
    """The impressions with all three kinds of events, and the labels `relevance` and `judgment`."""
    return _with_labels(
        _attribute_events(searches, clicks, {"view": views, "purchase": purchases})
    )


def with_labels(
    impressions: DataFrame, clicks: DataFrame, views: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Add the columns of `labelled_results` to impressions that are already expanded."""
    return _with_labels(
        with_clicks(with_session_events(impressions, views, purchases), clicks)
    )


def filter_events_for_searches(
    searches: DataFrame, clicks: DataFrame, views: DataFrame, purchases: DataFrame
) -> list[DataFrame]:
    """The three logs, cut down to the events that could belong to one of a few `searches`."""
    return [
        lookup_join(log, searches.select(owner).distinct(), [owner], "left_semi")
        for log, owner in zip((clicks, views, purchases), EVENT_JOIN_KEYS.values())
    ]


def union_event_logs(
    clicks: DataFrame, views: DataFrame, purchases: DataFrame
) -> DataFrame:
    """The three logs as one: `owner` (see `EVENT_OWNERS`), `item_id`, `kind` and `timeframe`."""
    return union_all(
        log.selectExpr(f"{owner} AS owner", "item_id", f"'{kind}' AS kind", "timeframe")
        for log, (kind, owner) in zip(
            (clicks, views, purchases), EVENT_JOIN_KEYS.items()
        )
    )


def filter_to_shown_items(clicked_items: DataFrame, searches: DataFrame) -> DataFrame:
    """Of rows with a `query_id` and an `item_id`, those whose keyword search showed the item.

    Adds the `search_tokens`. Where unclicked impressions don't matter, this spares expanding them.
    """
    lists = searches.select(
        "query_id", "search_tokens", parse_result_ids().alias("ids")
    )
    matched = lookup_join(
        clicked_items, filter_keyword_searches(lists), ["query_id"], "inner"
    )
    return matched.filter("array_contains(ids, item_id) IS TRUE").drop("ids")


def attribute_purchases_to_last_click(
    purchases: DataFrame, clicks: DataFrame, searches: DataFrame
) -> DataFrame:
    """Give each purchase the one search whose click on the item last preceded it in the session.

    Of simultaneous clicks, that of the larger query id wins. A null session matches nothing.
    Clicks and purchases are merged into one timeline, so no purchase meets more than one click.
    """
    sessions = searches.filter("session_id IS NOT NULL").select(
        "query_id", "session_id", "search_tokens"
    )
    clicked = clicks.selectExpr(*QUERY_ITEM_KEYS, "timeframe", "false AS bought")
    bought = purchases.selectExpr(
        *SESSION_ITEM_KEYS, "timeframe", "order_number", "true AS bought"
    )
    events = union_all([lookup_join(clicked, sessions, ["query_id"], "inner"), bought])
    timeline = with_previous(
        events.groupBy(*events.columns).agg(F.count("*").alias("copies")),
        keys=SESSION_ITEM_KEYS,
        order=["timeframe", "bought", "query_id", "order_number"],
        values=["search_tokens"],
        among=~F.col("bought"),
    )
    return repeat_rows(timeline.filter("bought"), "copies").selectExpr(
        "session_id",
        "order_number",
        "item_id",
        "timeframe AS purchase_time",
        "previous.query_id",
        "previous.search_tokens",
        "timeframe - previous.timeframe AS delay_ms",
    )


def _join_session_signatures(searches: DataFrame, events: DataFrame) -> DataFrame:
    """The keyword searches of sessions with `events`, with the `_signature` of those' items."""
    signatures = events.groupBy("session_id").agg(
        F.expr(f"bit_or({_ITEM_BIT_EXPR}) AS _signature")
    )
    return lookup_join(
        filter_keyword_searches(searches), signatures, ["session_id"], "inner"
    )


def _attribute_events(
    searches: DataFrame, clicks: DataFrame, logs: dict[str, DataFrame]
) -> DataFrame:
    """The impressions with their clicks and with their session's events in `logs`.

    Only impressions that pass their session's signature are shuffled. The events that they find
    join the search, like its clicks, while its list is still one row.
    """
    events = union_all(
        log.selectExpr("session_id", "bigint(item_id)") for log in logs.values()
    )
    likely = (
        _join_session_signatures(searches, events)
        .withColumn("item_id", F.explode(parse_result_ids()))
        .filter(f"{_ITEM_BIT_EXPR} & _signature != 0")
        .select("query_id", *SESSION_ITEM_KEYS)
    )
    visits = lookup_join(
        likely, _aggregate_events(logs, SESSION_ITEM_KEYS), SESSION_ITEM_KEYS, "inner"
    )
    found = union_all(
        [
            _aggregate_events({"click": clicks}, QUERY_ITEM_KEYS),
            visits.drop("session_id"),
        ]
    )
    measures = (
        F.max(measure).alias(measure)
        for measure in found.drop(*QUERY_ITEM_KEYS).columns
    )
    summary = found.groupBy(*QUERY_ITEM_KEYS).agg(*measures)
    return _with_event_flags(_explode_with_summary(searches, summary), ["click", *logs])


def _explode_with_summary(searches: DataFrame, summary: DataFrame) -> DataFrame:
    """`expand_results` with the measures of a `summary` that has one row per search and item."""
    lists = parse_result_lists(searches)
    summary = summary.withColumnRenamed("query_id", "search")
    measures = summary.drop("search", "item_id").columns
    listed = F.expr("query_id = search AND array_contains(result_items, item_id)")
    # One map per measure, so that those which a job doesn't use are never computed.
    maps = (
        F.expr(
            f"map_from_entries(collect_list(nvl2(item_id, (item_id, {m}), NULL))) AS {m}"
        )
        for m in measures
    )
    own_columns = (
        F.first(column).alias(column) for column in lists.drop("query_id").columns
    )
    # A merge join leaves the rows grouped by search, so gathering them needs no second shuffle.
    by_search = lists.join(summary.hint("merge"), listed, "left").groupBy("query_id")
    shown = explode_parsed_lists(by_search.agg(*own_columns, *maps))
    return shown.withColumns(
        {m: F.try_element_at(m, F.col("item_id")) for m in measures}
    )


def _aggregate_events(logs: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """One row per key, with the number, the first time and the mean time of each kind's events."""
    tagged = [
        log.selectExpr(*keys, "timeframe", f"{tag} AS tag")
        for tag, log in enumerate(logs.values())
    ]
    measures = []
    for tag, kind in enumerate(logs):
        time = F.expr(f"if(tag = {tag}, timeframe, NULL)")
        measures += [
            F.expr(f"count_if(tag = {tag}) AS n_{kind}s"),
            F.min(time).alias(f"{kind}_time"),
            F.avg(time).alias(f"mean_{kind}_time"),
        ]
    return union_all(tagged).groupBy(*keys).agg(*measures)


def _with_event_flags(joined: DataFrame, kinds: list[str]) -> DataFrame:
    counted = joined.fillna(0, [f"n_{kind}s" for kind in kinds])
    return counted.withColumns(
        {EVENT_FLAGS[kind]: F.expr(f"n_{kind}s > 0") for kind in kinds}
    )


def _with_labels(attributed: DataFrame) -> DataFrame:
    return attributed.withColumns({"relevance": relevance(), "judgment": judgment()})
