"""Reports on user engagement with search results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.features.attribution import QUERY_ITEM_KEYS, filter_to_shown_items
from shelfrank.features.impressions import filter_keyword_searches
from shelfrank.features.terms import TERM_ITEM_KEYS, event_flag_aggregates
from shelfrank.functions.numbers import or_zero
from shelfrank.functions.results import parse_result_ids
from shelfrank.functions.tokens import token_jaccard, token_set
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordered import with_previous
from shelfrank.operators.similarity import top_matches
from shelfrank.storage.scratch import materialize


def position_rates(labelled_impressions: DataFrame) -> DataFrame:
    """Compute the click, view and purchase rates of impressions at each list position."""
    return labelled_impressions.groupBy("position").agg(
        F.expr("count(*) AS impressions"),
        F.expr("avg(int(clicked)) AS click_rate"),
        F.expr("avg(int(viewed)) AS view_rate"),
        F.expr("avg(int(purchased)) AS purchase_rate"),
    )


def category_funnel(
    labelled_impressions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate searches, impressions, outcomes and click-to-purchase conversion per category."""
    conversion_rate = F.expr(
        "try_divide(count_if(clicked AND purchased), count_if(clicked))"
    )
    return (
        lookup_join(labelled_impressions, categories.distinct(), ["item_id"], "inner")
        .groupBy("category_id")
        .agg(
            F.count_distinct("query_id").alias("searches"),
            *event_flag_aggregates(),
            conversion_rate.alias("conversion_rate"),
        )
    )


def search_string_failures(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count zero-result searches and searches with no clicked results per search string."""
    clicked_queries = (
        filter_to_shown_items(clicks.select(*QUERY_ITEM_KEYS).distinct(), searches)
        .selectExpr("query_id", "true AS answered")
        .distinct()
    )
    outcomes = (
        filter_keyword_searches(searches)
        .withColumn("empty", or_zero(F.array_size(parse_result_ids())) == 0)
        .join(clicked_queries, "query_id", "left")
        .withColumn("failed", F.isnull("answered"))
    )
    return outcomes.groupBy("search_tokens").agg(
        F.expr("count(*) AS searches"),
        F.expr("count_if(empty) AS empty_searches"),
        F.expr("count_if(failed AND NOT empty) AS unclicked_searches"),
        F.expr("avg(int(failed)) AS failure_rate"),
    )


def top_clicked_items(impressions_with_clicks: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most clicked items per search string, breaking ties by fewest impressions."""
    rank_window = Window.partitionBy("search_tokens").orderBy(
        F.desc("clicked_impressions"), "impressions", "item_id"
    )
    pair_stats = impressions_with_clicks.groupBy(*TERM_ITEM_KEYS).agg(
        F.count_if("clicked").alias("clicked_impressions"),
        F.count("*").alias("impressions"),
        F.avg("position").alias("mean_position"),
    )
    # Spark also applies the rank limit before the shuffle, which limits skew from hot keys.
    return (
        pair_stats.filter("clicked_impressions > 0")
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= k)
        .select("search_tokens", "item_rank", *pair_stats.columns[1:])
    )


def reformulations(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count query reformulations: transitions from one search string to another in a session.

    A reformulation counts as `rescued` if the first search had no clicks and the second did.
    """
    clicked_queries = (
        clicks.select("query_id").distinct().withColumn("clicked", F.lit(True))
    )
    session_searches = (
        filter_keyword_searches(searches)
        .filter("session_id IS NOT NULL")
        .join(clicked_queries, "query_id", "left")
        .selectExpr(
            "session_id", "query_id", "search_tokens", "clicked IS TRUE AS clicked"
        )
    )
    return (
        with_previous(
            session_searches,
            ["session_id"],
            ["query_id"],
            values=["search_tokens", "clicked"],
        )
        .selectExpr(
            "previous.search_tokens AS from_tokens",
            "search_tokens AS to_tokens",
            "clicked AND NOT previous.clicked AS rescued",
        )
        .filter("from_tokens != to_tokens")
        .groupBy("from_tokens", "to_tokens")
        .agg(F.count("*").alias("rewrites"), F.count_if("rescued").alias("rescued"))
        .withColumn("jaccard", token_jaccard("from_tokens", "to_tokens"))
    )


def catalog_matches(
    searches: DataFrame, products: DataFrame, min_jaccard: float = 0.5, k: int = 10
) -> DataFrame:
    """Return each search string's top `k` products by name similarity, with `ever_shown` flags."""
    search_strings = materialize(
        filter_keyword_searches(searches).select("search_tokens").distinct()
    )
    probes = search_strings.select(
        F.col("search_tokens").alias("probe"),
        token_set("search_tokens").alias("tokens"),
    )
    targets = products.filter("name_tokens IS NOT NULL").select(
        F.col("item_id").alias("target"), token_set("name_tokens").alias("tokens")
    )
    matches = top_matches(probes, targets, min_jaccard, k).selectExpr(
        "probe AS search_tokens", "match_rank", "target AS item_id", "jaccard"
    )
    # Join each search string's few matches to its unexploded lists to avoid shuffling impressions.
    matches = materialize(matches)
    matched_ids = matches.groupBy("search_tokens").agg(
        F.collect_list("item_id").alias("best")
    )
    result_lists = lookup_join(
        filter_keyword_searches(searches), matched_ids, ["search_tokens"], "inner"
    )
    shown_matches = result_lists.withColumn(
        "item_id", F.explode(F.array_intersect(parse_result_ids(), "best"))
    )
    shown_matches = shown_matches.selectExpr(
        *TERM_ITEM_KEYS, "true AS ever_shown"
    ).distinct()
    flagged_matches = matches.join(shown_matches, TERM_ITEM_KEYS, "left").fillna(
        False, "ever_shown"
    )
    return flagged_matches.select(*matches.columns, "ever_shown")
