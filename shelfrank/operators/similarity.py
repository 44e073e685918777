"""Exact top-k Jaccard similarity join that avoids enumerating all pairs of sets sharing a token."""

import json
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.tokens import set_jaccard
from shelfrank.operators.joins import lookup_join, union_all

# Tolerance for floating-point error in size bounds such as 0.3 * 10.
_EPSILON = 1e-9

# Sets up to this size have few enough non-empty subsets (under 2^10) to enumerate.
_MAX_SHORT_SET_SIZE = 10

_SIGNATURE_TOKENS = 3


def top_matches(
    probes: DataFrame, targets: DataFrame, threshold: float, k: int
) -> DataFrame:
    """Return each probe's top `k` targets with a Jaccard similarity of at least `threshold`.

    `probes` has the columns `probe` and `tokens`, and `targets` has `target` and `tokens`. Token
    arrays must be non-empty, sorted and deduplicated. Both inputs are scanned several times.
    Returns `probe`, `target`, `jaccard` and a one-based `match_rank`, ordered by descending
    similarity with ties broken by target.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    probes, targets = (
        df.withColumn("size", F.array_size("tokens")) for df in (probes, targets)
    )
    candidates = union_all(
        find_candidates(probes, targets, threshold - _EPSILON, k)
        for find_candidates in (_short_set_candidates, _score_long_set_candidates)
    )
    pairs = (
        candidates.filter(F.col("jaccard") >= threshold)
        .groupBy("probe", "target")
        .agg(F.max("jaccard").alias("jaccard"))
    )
    return _top_k_per_key(
        pairs, "probe", [F.desc("jaccard"), "target"], k, "match_rank"
    )


def _short_set_candidates(
    probes: DataFrame, targets: DataFrame, threshold: float, k: int
) -> DataFrame:
    """Generate candidate pairs of short sets, using their common subsets as join keys.

    For a given intersection with a probe, smaller targets are more similar. Only the first `k` by
    size and id can reach the top `k`, so each subset joins to at most `k` targets regardless of
    token frequency. A pair's true similarity is the one computed from its largest common subset.
    """
    probe_subsets = _explode_subsets(probes, threshold).selectExpr(
        "probe", "size AS probe_size", "subset"
    )
    # Few target subsets occur in any probe, so prefilter on their hashes to reduce shuffle size.
    subset_hash = F.hash("subset").alias("key")
    hashed = _explode_subsets(targets, threshold).select("target", "mask", subset_hash)
    hash_matches = lookup_join(
        hashed, probe_subsets.select(subset_hash).distinct(), ["key"], "left_semi"
    )
    masks = hash_matches.groupBy("target").agg(F.collect_set("mask").alias("masks"))
    target_subsets = _apply_bitmasks(
        lookup_join(targets, masks, ["target"], "inner"), F.col("masks")
    )
    top_targets = _top_k_per_key(
        target_subsets, "subset", ["size", "target"], k, "subset_rank"
    )
    overlap = F.array_size("subset")
    jaccard = overlap / (F.col("probe_size") + F.col("size") - overlap)
    pairs = lookup_join(probe_subsets, top_targets, ["subset"], "inner")
    return pairs.select("probe", "target", jaccard.alias("jaccard"))


def _explode_subsets(sets: DataFrame, threshold: float) -> DataFrame:
    """Explode each short set into one row per `subset` large enough to meet `threshold`."""
    masks = [
        [mask for mask in range(1, 2**size) if mask.bit_count() >= threshold * size]
        for size in range(_MAX_SHORT_SET_SIZE + 1)
    ]
    masks_by_size = F.from_json(F.lit(json.dumps(masks)), "array<array<int>>")
    return _apply_bitmasks(
        sets.filter(F.col("size") <= _MAX_SHORT_SET_SIZE), F.get(masks_by_size, "size")
    )


def _apply_bitmasks(sets: DataFrame, masks: Column) -> DataFrame:
    """Return one row per set and `mask`, with the `subset` of tokens that the mask selects."""
    subset = F.expr("filter(tokens, (token, i) -> bit_get(mask, i) = 1)")
    return sets.withColumn("mask", F.explode(masks)).withColumn("subset", subset)


def _score_long_set_candidates(
    probes: DataFrame, targets: DataFrame, threshold: float, k: int
) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair from `long_set_candidates`."""
    meets_min_size = F.col("size") >= threshold * (_MAX_SHORT_SET_SIZE + 1)
    probes = probes.filter(meets_min_size)
    # Among targets with identical tokens, only the first k can be in any probe's top k.
    targets = _top_k_per_key(
        targets.filter(meets_min_size), "tokens", ["target"], k, "copy_rank"
    )
    pairs = long_set_candidates(probes, targets, threshold)
    pairs = lookup_join(
        pairs, probes.selectExpr("probe", "tokens AS probe_tokens"), ["probe"]
    )
    pairs = lookup_join(pairs, targets, ["target"])
    return pairs.select(
        "probe", "target", set_jaccard("probe_tokens", "tokens").alias("jaccard")
    )


def long_set_candidates(
    probes: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Generate candidate pairs with at least one long set, using prefix filtering.

    Similar sets always share a few of their rarest tokens, so there are no false negatives.

    This extends the prefix filter of Bayardo, Ma and Srikant (2007) from one token to three. A pair
    is joined at the `level` of its larger set, where sizes double with each level. Tokens are
    hashed into 2^level buckets (`classes`) and combined only within a bucket, so the number of
    signatures is linear in set size. Of any 2 * classes + 1 shared tokens, three share a bucket.
    """
    signature_length = min(
        _SIGNATURE_TOKENS, ceil(threshold * (_MAX_SHORT_SET_SIZE + 1))
    )
    all_tokens = union_all([probes, targets]).select(F.explode("tokens").alias("token"))
    frequencies = all_tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    probe_signatures = _prefix_signatures(
        probes, "probe", frequencies, threshold, signature_length
    )
    target_signatures = _prefix_signatures(
        targets, "target", frequencies, threshold, signature_length
    )
    # At least one side of a pair must be at its own size level (`at_home`).
    target_level_flags = F.expr("if(at_home, array(true, false), array(true))")
    probe_signatures = probe_signatures.withColumn(
        "at_home", F.explode(target_level_flags)
    )

    max_overlap = F.expr("least(probe_reach, target_reach)")
    return (
        lookup_join(
            target_signatures, probe_signatures, ["signature", "at_home"], "inner"
        )
        .filter(
            max_overlap
            >= threshold * (F.expr("probe_size + target_size") - max_overlap)
        )
        .select("probe", "target")
        .distinct()
    )


def _prefix_signatures(
    sets: DataFrame,
    key: str,
    frequencies: DataFrame,
    threshold: float,
    signature_length: int,
) -> DataFrame:
    """Hash combinations of `signature_length` prefix tokens into signatures.

    Prefix tokens are those that could be among the rarest shared with a similar set. `reach` is
    the upper bound on the overlap if they are.
    """
    size = F.col("size")
    level_min_size = (_MAX_SHORT_SET_SIZE + 1) * F.col("classes")
    levels = F.sequence(F.lit(0), F.ceil(F.log2(size / threshold)).cast("int"))
    frequency_window = Window.partitionBy(key).orderBy("frequency", "token")
    tokens = sets.selectExpr(
        key, "array_size(tokens) AS size", "explode(tokens) AS token"
    )
    signatures = (
        lookup_join(tokens, frequencies, ["token"])
        .withColumn("place", F.row_number().over(frequency_window))
        .withColumn("level", F.explode(levels))
        .withColumn("classes", F.expr("shiftleft(1L, level)"))
        .filter((size < 2 * level_min_size) & (size >= threshold * level_min_size))
        .withColumn(
            "reach",
            F.expr(f"least(size - place + 1 + {signature_length - 1} * classes, size)"),
        )
        .filter(F.col("reach") >= threshold * F.greatest(size, level_min_size))
        .groupBy(key, "size", "classes", F.pmod(F.xxhash64("token"), "classes"))
        .agg(F.expr("sort_array(collect_list(struct(place, token, reach))) AS later"))
        .withColumn("signature", F.col("classes"))
    )
    for _ in range(signature_length):
        signatures = signatures.select(
            "*", F.posexplode("later").alias("index", "entry")
        ).selectExpr(
            *(key, "size", "classes", "entry.reach"),
            "xxhash64(signature, entry.token) AS signature",
            "slice(later, index + 2, size) AS later",
        )
    return signatures.select(
        *(key, "signature", (size >= level_min_size).alias("at_home")),
        *(F.col(column).alias(f"{key}_{column}") for column in ("size", "reach")),
    )


def _top_k_per_key(
    df: DataFrame, key: str, order: list[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per key. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
