"""BM25 relevance of product names to search strings (Robertson and Zaragoza, 2009).

The Jaccard feature weights all tokens equally, so a word found in half the catalogue counts as much
as a model number. BM25 weights tokens by inverse document frequency (IDF) instead. Tokens are
lowercased and trimmed, and empty tokens are dropped.

Weights are computed once per distinct search string. Names are repartitioned by search, so the
weights are shuffled once per search and impressions are never exploded into one row per token.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.features.impressions import (
    repartition_by_source_size,
    explode_distinct_results,
    filter_keyword_searches,
)
from shelfrank.functions.numbers import or_zero
from shelfrank.functions.tokens import tokens, words
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize


@dataclass(frozen=True)
class NameStatistics:
    """Corpus statistics for a catalogue's product names.

    `frequencies` holds the document frequency (`holders`) of each `token`, `names` is the number
    of names, and `mean_size` is their mean length in tokens.
    """

    frequencies: DataFrame
    names: int
    mean_size: float

    @classmethod
    def of(cls, products: DataFrame) -> "NameStatistics":
        """Compute statistics from `products`, excluding null names but including empty ones."""
        tokenized_names = products.filter("name_tokens IS NOT NULL").select(
            words("name_tokens").alias("name")
        )
        num_names, mean_length = tokenized_names.agg(
            F.count("*"), F.avg(F.size("name"))
        ).first()
        exploded_tokens = tokenized_names.select(
            F.explode(F.array_distinct("name")).alias("token")
        )
        frequencies = materialize(
            exploded_tokens.groupBy("token").agg(F.count("*").alias("holders"))
        )
        return cls(frequencies, num_names, mean_length or 1.0)

    def weigh(self, searches: DataFrame) -> DataFrame:
        """Compute the per-token IDF `weights` and the `total_weight` of each search string.

        Duplicate tokens count once. Out-of-vocabulary tokens have the highest IDF and contribute
        to `total_weight`, but are omitted from `weights`.
        """
        search_strings = (
            filter_keyword_searches(searches).select("search_tokens").distinct()
        )
        token = F.explode_outer(F.array_distinct(words("search_tokens")))
        idf = F.log((self.names + 1) / (or_zero("holders") + 0.5))
        known_token_weight = F.when(F.isnotnull("holders"), F.struct("token", "weight"))
        return (
            lookup_join(
                search_strings.withColumn("token", token), self.frequencies, ["token"]
            )
            .withColumn("weight", F.when(F.isnotnull("token"), idf))
            .groupBy("search_tokens")
            .agg(
                F.sum("weight").alias("total_weight"),
                F.sort_array(F.collect_list(known_token_weight)).alias("weights"),
            )
        )


def compute_name_relevance(
    searches: DataFrame,
    products: DataFrame,
    statistics: NameStatistics | None = None,
    saturation: float = 1.2,
    length_penalty: float = 0.75,
) -> DataFrame:
    """Compute four name relevance features per keyword search and distinct item.

    `matched_tokens` counts the distinct search tokens found in the name, and `weight_covered` is
    their share of the search's total weight, or null if the search has no tokens. `relative_bm25`
    is `bm25` divided by the result list's maximum, or null if no item in the list matches. All
    four are null for an unknown product or a null name.

    `saturation` and `length_penalty` are BM25's k1 and b. Pass the `statistics` of the training
    catalogue to keep scores comparable after products are added.
    """
    statistics = statistics or NameStatistics.of(products)
    weights = materialize(statistics.weigh(searches))
    search_strings = filter_keyword_searches(searches).select(
        "query_id", "search_tokens"
    )
    search_weights = lookup_join(search_strings, weights, ["search_tokens"])
    # A sort-merge join keeps an item's rows adjacent, so the repeated name compresses well.
    name = F.array_join(words("name_tokens"), ",").alias("name")
    product_names = products.select("item_id", name).hint("merge")
    results_with_names = lookup_join(
        explode_distinct_results(searches).select("query_id", "item_id"),
        product_names,
        ["item_id"],
    )

    relative_length = F.size("name") / statistics.mean_size
    length_norm = saturation * (1 - length_penalty + length_penalty * relative_length)

    def score_term(match: Column) -> Column:
        term_frequency = F.size("name") - F.size(F.array_remove("name", match["token"]))
        return (
            match["weight"]
            * term_frequency
            * (saturation + 1)
            / (term_frequency + length_norm)
        )

    matched_weights = F.filter(
        "weights", lambda entry: F.array_contains("name", entry["token"])
    )
    covered_weight = F.aggregate(
        "matches", F.lit(0.0), lambda acc, match: acc + match["weight"]
    )
    bm25 = F.aggregate(
        "matches", F.lit(0.0), lambda acc, match: acc + score_term(match)
    )
    max_bm25 = F.max("bm25").over(Window.partitionBy("query_id"))
    return (
        repartition_by_source_size(results_with_names, searches, "query_id")
        .join(search_weights, "query_id")
        .withColumn("name", F.array_remove(tokens("name"), ""))
        .withColumn("matches", F.when(F.isnotnull("name"), matched_weights))
        .select(
            *("query_id", "item_id"),
            F.array_size("matches").alias("matched_tokens"),
            F.try_divide(covered_weight, "total_weight").alias("weight_covered"),
            bm25.alias("bm25"),
        )
        .withColumn("relative_bm25", F.try_divide("bm25", max_bm25))
    )
