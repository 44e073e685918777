"""Filter searches and explode their result lists into impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.results import rank_score, parse_result_ids
from shelfrank.operators.expand import explode_with_position
from shelfrank.storage.files import input_bytes

# This many bytes of stored searches explode into a few hundred thousand impressions.
_BYTES_PER_TASK = 2 << 20


def filter_keyword_searches(searches: DataFrame) -> DataFrame:
    """Keep searches with a non-null search string, even an empty one. The rest are browse-only."""
    return searches.filter("search_tokens IS NOT NULL")


def filter_train_split(df: DataFrame) -> DataFrame:
    """Keep rows in the training split. Rows with a null `is_test` are in neither split."""
    return df.filter("is_test = false")


def filter_test_split(df: DataFrame) -> DataFrame:
    """Keep rows in the test split."""
    return df.filter("is_test = true")


def exclude_test_split(df: DataFrame) -> DataFrame:
    """Keep rows in the training split and rows with a null `is_test`."""
    return df.filter("is_test IS NOT TRUE")


def explode_results(searches: DataFrame) -> DataFrame:
    """Explode keyword searches into one row per impression, keeping the other search columns.

    Adds `position` (0-based), `item_id`, `rank_size` (the list's last position) and `rank_score`.
    """
    return explode_parsed_lists(parse_result_lists(searches))


def explode_parsed_lists(result_lists: DataFrame) -> DataFrame:
    """Explode the output of `parse_result_lists` into impressions. See `explode_results`."""
    result_lists = result_lists.withColumn(
        "rank_size", F.array_size("result_items") - 1
    )
    impressions = explode_with_position(
        result_lists, "result_items", "position", "item_id"
    )
    return impressions.withColumn("rank_score", rank_score("position", "rank_size"))


def explode_distinct_results(searches: DataFrame) -> DataFrame:
    """Return one row per keyword search and distinct item, numbered by first `appearance`."""
    result_lists = parse_result_lists(searches).withColumn(
        "result_items", F.array_distinct("result_items")
    )
    return explode_with_position(result_lists, "result_items", "appearance", "item_id")


def parse_result_lists(searches: DataFrame) -> DataFrame:
    """Repartition keyword searches by `query_id` and parse `result_items` into an array of ids.

    Exploding grows the data twentyfold, so the input file layout is a poor guide to the workload.
    Searches are shuffled before they are exploded, and a subsequent join, window or aggregation
    by search reuses that shuffle.
    """
    keyword_searches = repartition_by_source_size(
        filter_keyword_searches(searches), searches, "query_id"
    )
    return keyword_searches.withColumn("result_items", parse_result_ids())


def estimate_block_count(searches: DataFrame) -> int:
    """Estimate how many task-sized blocks are needed to hold the impressions of `searches`."""
    spark = searches.sparkSession
    size_bytes = input_bytes(searches)
    if not size_bytes:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism)


def repartition_by_source_size(
    df: DataFrame, source: DataFrame, *keys: str
) -> DataFrame:
    """Repartition `df` by `keys`, scaling the partition count with the input file size of `source`.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which can put millions of
    impressions into one sort or hash table. AQE therefore only chooses the partition count when
    the size-based estimate does not exceed the default parallelism.
    """
    num_partitions = input_bytes(source) // _BYTES_PER_TASK
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)
