"""Test export disk usage: shuffle file cleanup and reuse of the materialized matrix."""

import gzip

from shelfrank.cli import get_jobs
from shelfrank.storage.scratch import shuffles_removed
from tests.support import physical_plan


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    contexts = [shuffles_removed(spark), shuffles_removed(spark)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        assert spark.conf.get(config_key) == "true"
        context.__exit__(None, None, None)
    assert spark.conf.get(config_key) == original_value


def test_refresh_reuses_matrix_materialized_for_export(spark, empty_dir):
    assert "Join" not in physical_plan(
        get_jobs()["refresh_dataset_from_deliveries"](spark, empty_dir)
    )
