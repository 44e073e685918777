"""Tests for BM25 scoring of product names against hand-computed values."""

from math import log

from shelfrank.features.name_relevance import NameStatistics, compute_name_relevance
from shelfrank.plans import candidates, sql
from shelfrank.schema import PRODUCTS, SEARCHES
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, make_table

# Four non-null names with nine tokens in total. Document frequency is 3 for "hat" and 1 for "wool".
NAMES = {1: "red,hat", 2: " Wool ,cap", 3: "hat,HAT,,big,old", 4: "hat,", 5: None}
HAT, WOOL, UNKNOWN = (
    log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5)) for doc_freq in (3, 1, 0)
)


def make_catalog(spark, names=NAMES):
    return make_table(
        spark, PRODUCTS, [(item_id, 1.0, name) for item_id, name in names.items()]
    )


def searches(spark, search_tokens: str, items: str):
    return make_table(spark, SEARCHES, [(1, 1, 0, None, search_tokens, items, False)])


def bm25_term_score(idf: float, term_freq: int, doc_length: int) -> float:
    return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / 2.25))


def test_rare_token_scores_higher_than_common_token(spark):
    scores_df = compute_name_relevance(
        searches(spark, "hat,wool,Hat,xyz", "1,2,3,3,5,6"), make_catalog(spark)
    )
    total_idf = HAT + WOOL + UNKNOWN
    max_score = bm25_term_score(WOOL, 1, 2)
    assert_same_rows(
        scores_df.drop("query_id"),
        [
            (
                1,
                1,
                HAT / total_idf,
                bm25_term_score(HAT, 1, 2),
                bm25_term_score(HAT, 1, 2) / max_score,
            ),
            (2, 1, WOOL / total_idf, max_score, 1.0),
            (
                3,
                1,
                HAT / total_idf,
                bm25_term_score(HAT, 2, 4),
                bm25_term_score(HAT, 2, 4) / max_score,
            ),
            (5, None, None, None, None),
            (6, None, None, None, None),
        ],
    )


def test_search_without_tokens_matches_nothing(spark):
    scores_df = compute_name_relevance(
        searches(spark, " , ", "1"), make_catalog(spark, {1: ""})
    )
    assert_same_rows(scores_df, [(1, 1, 0, None, 0.0, None)])


def test_score_equals_idf_when_saturation_is_zero(spark):
    scores_df = compute_name_relevance(
        searches(spark, "hat", "1,3,4"), make_catalog(spark), saturation=0
    )
    assert_same_rows(
        scores_df.select("item_id", "bm25"), [(1, HAT), (3, HAT), (4, HAT)]
    )


def test_precomputed_statistics_keep_scores_stable_as_catalog_grows(spark):
    searches_df = searches(spark, "wool", "2")
    statistics = NameStatistics.of(make_catalog(spark))
    expanded_df = make_catalog(spark, NAMES | dict.fromkeys(range(10, 30), "wool"))
    assert_same_rows(
        compute_name_relevance(searches_df, expanded_df, statistics).select("bm25"),
        [(bm25_term_score(WOOL, 1, 2),)],
    )
    assert (
        collect_rows(compute_name_relevance(searches_df, expanded_df).select("bm25"))[
            0
        ][0]
        < bm25_term_score(WOOL, 1, 2) / 2
    )


def test_scores_match_reference_sql_with_shuffle_joins(spark, like_a_cluster, odd_dir):
    scores_df = candidates.product_name_relevance(spark, odd_dir)
    assert_matches_sql(scores_df, odd_dir, sql.load_statement("product_name_relevance"))
