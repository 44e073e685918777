"""Test that job results are unchanged when simulated executor loss drops shuffle outputs."""

import threading

import pytest

from shelfrank.plans import analysis, sql, statistics
from tests.support import assert_matches_sql


@pytest.fixture
def losing_shuffles(spark):
    """Unregister all shuffle outputs twice a second for the first ten seconds."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(20):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "job",
    [
        statistics.impressions_fan_out,
        analysis.query_reformulations,
    ],
)
def test_job_recovers_from_lost_shuffle_outputs(
    spark, like_a_cluster, losing_shuffles, small_dir, job
):
    assert_matches_sql(
        job(spark, small_dir), small_dir, sql.load_statement(job.__name__)
    )
