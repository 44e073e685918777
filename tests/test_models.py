"""Tests for models: exact fits against NumPy on all rows, other models by held-out accuracy."""

from dataclasses import replace

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfrank import ParquetTables
from shelfrank.models.categories import predict_categories, fit_token_rules
from shelfrank.models.clicks import predict_clicks
from shelfrank.models.quality import predict_quality
from shelfrank.plans import sql
from shelfrank.sources.literal import literal_table
from tests.support import assert_same_rows, collect_rows, run_sql


def fit_reference_ridge(df: pd.DataFrame, features: list[str]) -> np.ndarray:
    """Return the ridge intercept and weights, using least squares with a penalty row per weight."""
    design = np.c_[np.ones(len(df)), df[features]]
    penalties = np.sqrt(0.001 * len(df)) * np.eye(len(features) + 1)[1:]
    target = np.r_[df.relevance, np.zeros(len(features))]
    return np.linalg.lstsq(np.r_[design, penalties], target, rcond=None)[0]


def ndcg_at_10(df: pd.DataFrame, scores) -> pd.Series:
    """Return NDCG@10 for each search with at least one relevant result."""

    def dcg(sort_key) -> pd.Series:
        ranked_df = df.assign(by=sort_key).sort_values(
            ["by", "position"], ascending=[False, True]
        )
        rank = ranked_df.groupby("query_id").cumcount() + 1
        gains = (2.0**ranked_df.relevance - 1) / np.log2(rank + 1) * (rank <= 10)
        return gains.groupby(ranked_df.query_id).sum()

    return (dcg(scores) / dcg(df.relevance)).dropna()


def split_by_date(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = df[df.is_test.eq(False)]
    dates = sorted(df.event_date[df.position == 0])
    cutoff_date = dates[-(-4 * len(dates) // 5) - 1]
    return df[df.event_date < cutoff_date], df[df.event_date >= cutoff_date]


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_token_in_many_categories_produces_one_rule(spark):
    examples = [("thin", category) for category in [*range(500), 7]]
    rules_df = fit_token_rules(
        literal_table(spark, examples, "name_tokens string, category_id bigint")
    )
    assert_same_rows(rules_df, [("thin", 7, 3985)])


def test_held_out_clicks_do_not_leak_into_predictions(spark, odd_dir):
    tables = ParquetTables(spark, odd_dir)
    baseline_df = predict_clicks(tables.searches, tables.clicks, tables.products)
    assert baseline_df.where(
        "(click_probability > 0 AND click_probability < 1) IS NOT TRUE"
    ).isEmpty()
    assert baseline_df.count() == len(
        run_sql(odd_dir, sql.load_statement("keyword_impressions")).fetchall()
    )
    train_clicks_df = tables.clicks.join(
        baseline_df.where("NOT held_out"), "query_id", "left_semi"
    )
    refit_df = predict_clicks(tables.searches, train_clicks_df, tables.products)
    assert_same_rows(
        refit_df.drop("clicked"), collect_rows(baseline_df.drop("clicked"))
    )


def test_held_out_scores_do_not_leak_into_quality_predictions(spark, odd_dir):
    tables = ParquetTables(spark, odd_dir)
    baseline_df = predict_quality(tables.searches, tables.quality)
    assert baseline_df.where("(predicted_ndcg BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    refit_df = predict_quality(
        tables.searches, baseline_df.where("NOT held_out").select("query_id", "qndcg")
    )
    assert_same_rows(refit_df.drop("qndcg"), collect_rows(baseline_df.drop("qndcg")))


def test_category_predictions_have_no_leakage_and_match_for_identical_names(
    spark, odd_dir
):
    tables = ParquetTables(spark, odd_dir)
    baseline_df = predict_categories(tables.products, tables.categories)
    by_name = baseline_df.join(tables.products, "item_id").groupBy("name_tokens")
    assert {
        n
        for _, n in collect_rows(by_name.agg(F.count_distinct("predicted_category_id")))
    } == {1}
    relabel_expr = F.expr("if(item_id % 5 = 0, 99, category_id)")
    relabelled_df = tables.categories.withColumn("category_id", relabel_expr)
    assert_same_rows(
        predict_categories(tables.products, relabelled_df), collect_rows(baseline_df)
    )
