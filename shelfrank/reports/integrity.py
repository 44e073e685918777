"""Input checks for nulls, orphans and duplicates that silently drop, blank or fan out feature rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.attribution import QUERY_ITEM_KEYS
from shelfrank.functions.results import parse_result_ids
from shelfrank.operators.joins import union_all
from shelfrank.schema import SearchLog


def integrity_report(log: SearchLog) -> DataFrame:
    """Count `violations` for each of twelve checks, covering keyword and non-keyword searches."""
    result_lists = log.searches.withColumn("ids", parse_result_ids())
    categorized_items = log.categories.selectExpr(
        "item_id", "true AS category"
    ).distinct()
    listed_items = (
        result_lists.select(F.explode(parse_result_ids()).alias("item_id"))
        .distinct()
        .join(log.products.selectExpr("item_id", "true AS product"), "item_id", "left")
        .join(categorized_items, "item_id", "left")
    )
    click_counts = (
        log.clicks.groupBy(*QUERY_ITEM_KEYS)
        .count()
        .join(
            result_lists.selectExpr("query_id", "ids", "true AS search"),
            "query_id",
            "left",
        )
    )
    check_results = [
        _count_violations(
            result_lists,
            no_session="count_if(session_id IS NULL)",
            no_split="count_if(is_test IS NULL)",
            no_results="count_if(ids IS NULL OR array_size(ids) = 0)",
            bad_entry="count_if(result_items != ''"
            " AND array_size(ids) < array_size(split(result_items, ',')))",
        ),
        _count_violations(
            listed_items,
            no_product="count_if(product IS NULL)",
            no_category="count_if(category IS NULL)",
        ),
        _count_violations(
            click_counts,
            click_unknown_search="sum(count) FILTER (WHERE search IS NULL)",
            click_not_shown="sum(count)"
            " FILTER (WHERE search AND array_contains(ids, item_id) IS NOT TRUE)",
        ),
        _count_violations(
            log.quality.join(log.searches, "query_id", "left_anti"),
            quality_unknown_search="count(*)",
        ),
    ]
    event_logs = {"clicks": log.clicks, "views": log.views, "purchases": log.purchases}
    for name, events in event_logs.items():
        row_counts = events.groupBy(*events.columns).count()
        check_results.append(
            _count_violations(row_counts, **{f"repeated_{name}": "sum(count - 1)"})
        )
    return union_all(check_results)


def _count_violations(df: DataFrame, **checks: str) -> DataFrame:
    """Evaluate the SQL aggregates in `checks` in one pass over `df`, returning a row per check."""
    totals = df.selectExpr(
        *(f"coalesce({count_expr}, 0) AS {name}" for name, count_expr in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "violations")
