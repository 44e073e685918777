"""Tests that impression shuffles include few columns and partition counts scale with input size."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfrank.cli import get_jobs
from shelfrank.features import impressions
from shelfrank.features.impressions import filter_train_split
from shelfrank.features.matrix import build_features
from shelfrank.features.products import build_scoring_features
from shelfrank.plans.sql import load_statement
from shelfrank.sources.parquet import ParquetTables
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def large_input(monkeypatch):
    """Patch the input size estimate so that every input requires 11 partitions."""
    monkeypatch.setattr(
        impressions, "input_bytes", lambda _: 11 * impressions._BYTES_PER_TASK
    )


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the intermediate DataFrames that a job writes to Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture
def shuffled(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's plan."""

    def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        assert exchange_inputs
        return [set(re.findall(r"(\w+)#", line)) for line in exchange_inputs]

    return get_shuffle_columns


def test_impressions_are_labelled_without_being_shuffled(spark, odd_dir, shuffled):
    labelled_df = get_jobs()["labelled_impressions"](spark, odd_dir)
    assert not any("position" in columns for columns in shuffled(labelled_df))


def test_ndcg_window_partitions_scale_with_input_size(spark, odd_dir, large_input):
    plan = physical_plan(get_jobs()["single_feature_ndcg"](spark, odd_dir))
    assert re.search(
        r"Window .*\n.*Sort .*\n(.*Project .*\n)?.*\(query_id#\w+, 11\)", plan
    )


def test_token_weights_are_not_shuffled_with_impressions(spark, odd_dir, shuffled):
    scored_df = get_jobs()["product_name_relevance"](spark, odd_dir)
    assert not any({"item_id", "weights"} <= columns for columns in shuffled(scored_df))


def test_scoring_features_compute_rank_score_after_shuffles(spark, odd_dir, shuffled):
    tables = ParquetTables(spark, odd_dir)
    features_df = build_scoring_features(tables.searches, tables.products)
    assert not any("rank_score" in columns for columns in shuffled(features_df))


def test_trailing_count_partitions_scale_with_input_size(spark, odd_dir, large_input):
    plan = physical_plan(get_jobs()["item_popularity_trailing_week"](spark, odd_dir))
    assert re.search(r"hashpartitioning\(item_id#\w+, event_date#\w+, 11\)", plan)
    assert re.search(r"hashpartitioning\(item_id#\w+, 11\)", plan)


def test_token_matching_does_not_explode_result_lists(spark, odd_dir):
    assert "posexplode" not in physical_plan(
        get_jobs()["catalog_token_matches"](spark, odd_dir)
    )


def test_train_split_filter_is_pushed_down_to_impressions_scan(spark, odd_dir, capsys):
    filter_train_split(build_features(ParquetTables(spark, odd_dir).log)).explain(
        "formatted"
    )
    scans = re.findall(r"\) Scan parquet ?\n(?:.+\n)+", capsys.readouterr().out)
    (impressions_scan,) = (scan for scan in scans if "relevance#" in scan)
    assert re.search(r"PushedFilters: .*is_test", impressions_scan)


def test_feature_profile_does_not_shuffle_price_per_impression(
    spark, odd_dir, written, shuffled
):
    dfs = [get_jobs()["feature_profile_by_split"](spark, odd_dir), *written]
    shuffles = [
        c for df in dfs if "Exchange" in physical_plan(df) for c in shuffled(df)
    ]
    assert not any({"query_id", "item_id", "price_log2"} <= c for c in shuffles)


def test_labelled_impressions_are_stored_as_one_row_per_query(spark, odd_dir, written):
    get_jobs()["feature_profile_by_split"](spark, odd_dir)
    (labelled_df,) = (df for df in written if "relevance" in df.columns)
    assert labelled_df.groupBy("query_id").count().filter("count > 1").isEmpty()
