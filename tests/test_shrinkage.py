"""Tests for mean shrinkage against known parameters and smoothed viewed rank on held-out sessions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.features.attribution import find_impressions_with_event
from shelfrank.features.impressions import explode_results
from shelfrank.features.items import compute_smoothed_viewed_rank
from shelfrank.sources.parquet import ParquetTables

GROUPS_DDL = "predictor double, size bigint, mean double, variance double"


def test_smoothing_reduces_error_on_held_out_sessions(spark, medium_dir):
    tables = ParquetTables(spark, medium_dir)
    is_held_out = F.pmod(F.hash("session_id"), 2) == 0
    train_df = tables.searches.filter(~is_held_out)
    test_df = tables.searches.filter(is_held_out)
    ranks_df = compute_smoothed_viewed_rank(
        explode_results(train_df), find_impressions_with_event(train_df, tables.views)
    )
    eval_df = find_impressions_with_event(test_df, tables.views).join(
        ranks_df, "item_id"
    )
    mse_exprs = (
        f"avg(pow({prefix}_viewed_rank - rank_score, 2))"
        for prefix in ("smoothed", "item")
    )
    smoothed_mse, baseline_mse = (
        eval_df.filter("scored_views BETWEEN 1 AND 5").selectExpr(*mse_exprs).first()
    )
    assert smoothed_mse < 0.9 * baseline_mse
