"""Position-based click model (PBM), fitted by expectation maximization (EM).

An impression is clicked if its position is examined and its item is attractive for the query.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.terms import TERM_ITEM_KEYS
from shelfrank.storage.scratch import materialize

_INITIAL_PROBABILITY = 0.5


def examination_by_position(impressions: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the total and clicked impression counts and `examination` probability per position.

    The only state between iterations is the examination probabilities, one per position in the
    longest result list. Attractiveness is derived from these and each query-item pair's counts,
    and recomputing it within a task is much cheaper than storing it. Each iteration is therefore a
    single scan that shuffles only partial sums.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    profiles = materialize(_build_click_profiles(impressions))
    history: list[np.ndarray] = []
    for _ in range(iterations - 1):
        position_stats = sorted(_run_em_step(profiles, history).collect())
        history.append(np.array([row.examination for row in position_stats]))
    return _run_em_step(profiles, history)


def _build_click_profiles(impressions: DataFrame) -> DataFrame:
    """Aggregate each query-item pair into `cells`, its click and skip counts by position.

    The array size is bounded by the longest result list. Pairs with identical profiles have the
    same attractiveness in every iteration, and most have only one or two impressions, so they are
    collapsed into one row and counted in `pairs`.
    """
    position_counts = impressions.groupBy(*TERM_ITEM_KEYS, "position").agg(
        F.count_if("clicked").alias("clicks"), F.expr("count_if(NOT clicked) AS skips")
    )
    profile = F.sort_array(F.collect_list(F.struct("position", "clicks", "skips")))
    return (
        position_counts.groupBy(*TERM_ITEM_KEYS)
        .agg(profile.alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("pairs"))
    )


def _run_em_step(profiles: DataFrame, history: Sequence[np.ndarray]) -> DataFrame:
    """Run the next EM iteration. `history` holds earlier examination probabilities by position."""

    def aggregate_by_position(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profile_ids = batch["cells"].value_parent_indices().to_numpy()
            position, clicks, skips = map(
                np.asarray, batch["cells"].flatten().flatten()
            )
            pair_counts, impressions = (
                batch["pairs"].to_numpy()[profile_ids],
                clicks + skips,
            )

            def expected_counts(
                latent_prob: np.ndarray, other_prob: np.ndarray
            ) -> np.ndarray:
                """Return the latent event's posterior expected count per profile and position."""
                skip_prob = np.where(skips > 0, 1 - latent_prob * other_prob, 1)
                return clicks + skips * latent_prob * (1 - other_prob) / skip_prob

            examination = attractiveness = np.full(len(position), _INITIAL_PROBABILITY)
            for past_examination in history:
                attractive_counts = np.bincount(
                    profile_ids, expected_counts(attractiveness, examination)
                )
                attractiveness = (
                    attractive_counts / np.bincount(profile_ids, impressions)
                )[profile_ids]
                examination = past_examination[position]

            totals = {
                "shown": impressions,
                "clicks": clicks,
                "examined": expected_counts(examination, attractiveness),
            }
            sums = {
                name: np.bincount(position, pair_counts * values)
                for name, values in totals.items()
            }
            positions = np.arange(len(sums["shown"]), dtype="int32")
            yield pa.record_batch({"position": positions, **sums})

    schema = "position int, shown double, clicks double, examined double"
    return (
        profiles.mapInArrow(aggregate_by_position, schema)
        .groupBy("position")
        .agg(
            F.expr("bigint(sum(shown)) AS impressions"),
            F.expr("bigint(sum(clicks)) AS clicked_impressions"),
            F.expr("try_divide(sum(examined), sum(shown)) AS examination"),
        )
    )
