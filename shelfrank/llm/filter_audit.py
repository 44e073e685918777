"""Count the documents each filter removes under every filter ordering, in a single pass.

Five filters have 32 subsets. Bit s of a document's survival bitmask is set if it passes every
filter in subset s. A positional popcount over a part's bitmasks gives the survivor count for each
subset, and the number removed at any step of any ordering is the difference of two such counts.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise, permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.support.arrays import run_start_mask
from shelfrank.llm.support.batches import map_shards
from shelfrank.operators.joins import lookup_join

MAX_FILTERS = 5

_WORD_BITS = 1 << MAX_FILTERS
_BITS = np.arange(_WORD_BITS, dtype=np.uint32)
_SHARD_BYTES = 64 << 20


def text_rejection_conditions(text_col: str = "text") -> dict[str, Column]:
    """Return the rejection conditions of four common text quality filters.

    `short` means fewer than 50 words, `repetitive` under 65% distinct words, `shouting` over 5% of
    code points in A-Z, and `symbols` any of `#$%&*|`. Null is treated as empty text, and words are
    split on whitespace.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    word_count = F.array_size(words).cast("long")
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "short": word_count < 50,
        "repetitive": 100 * F.array_size(F.array_distinct(words)).cast("long")
        < 65 * word_count,
        "shouting": 100 * uppercase_count > 5 * F.length(text).cast("long"),
        "symbols": text.rlike("[#$%&*|]"),
    }


def text_digest(text_col: str = "text") -> Column:
    """Return the SHA-256 digest of a text column, treating null as empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256))


def with_duplicate_flag(rows: DataFrame) -> DataFrame:
    """Set the `copy` flag on rows that share a `digest` with a row that has a smaller `doc_id`.

    Rows with a null id are never flagged and never cause another row to be flagged. Rows with the
    same id are not duplicates of each other.
    """
    min_ids = rows.groupBy("digest").agg(
        F.min("doc_id").alias("copy"), F.count("*").alias("n")
    )
    joined = lookup_join(
        rows.drop("copy"), min_ids.filter("n > 1").drop("n"), ["digest"]
    )
    return joined.withColumn("copy", F.expr("(copy < doc_id) IS TRUE"))


def count_survivors_by_subset(
    docs: DataFrame,
    failures: Sequence[Column],
    part: Column,
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Return a `survivors` matrix per `part`, with one row for all documents, then one per label.

    Column s counts the documents that pass every filter whose index is a set bit of s.
    """
    if not 0 < len(failures) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    mask = _survival_bitmask(failures)
    masks = [mask, *(F.when(label, mask).otherwise(0) for label in labels)]
    masks_df = docs.select(part.cast("string"), *masks).toDF(
        "part", *map(str, range(len(masks)))
    )

    count_cols = [
        [f"n_{row}_{bit}" for bit in range(_WORD_BITS)] for row in range(len(masks))
    ]
    ddl = "part string" + "".join(
        f", {name} bigint" for row in count_cols for name in row
    )
    sums = F.array(
        *(F.array(*map(F.sum, row[: 1 << len(failures)])) for row in count_cols)
    )
    partial_counts = map_shards(masks_df, "part", _count_survivors, ddl, _SHARD_BYTES)
    return partial_counts.groupBy("part").agg(sums.alias("survivors"))


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of counts per `part`, `filter_order` (a list of filter names) and `step`.

    `failures` maps up to five filter names to their rejection conditions. Each output row has the
    `filter` applied at that step and these counts:

    - `kept` and `removed`: rows remaining after the step, and rows removed by it;
    - `redundant`: rows that fail the filter but were removed earlier;
    - `unique_fails`: rows that fail only this filter;
    - `<label>_lost` for each of the `labels`: removed rows that meet the label's condition;
    - `shapley`: the filter's `removed` summed over all orderings, a multiple of its Shapley value.

    A null condition is treated as false, and a null `part` forms its own group. Input rows are not
    deduplicated. Each part gets every output row, including zero counts, and empty input gives an
    empty result. Only the given expressions are read, so input column names cannot collide.
    """
    names, labels = list(failures), labels or {}
    survivors = count_survivors_by_subset(
        docs, list(failures.values()), part, list(labels.values())
    )
    full_mask = (1 << len(names)) - 1
    shapley = (
        _shapley_value_sql(len(names), filter_idx) for filter_idx in range(len(names))
    )
    steps = (
        survivors.withColumn("shapley", F.expr(f"array({', '.join(shapley)})"))
        .select(
            "*",
            F.expr(f"inline(array({', '.join(_generate_step_structs(len(names)))}))"),
        )
        .toDF(
            "part",
            "survivors",
            "shapley",
            "numbers",
            "step",
            "number",
            "own",
            "earlier",
        )
    )
    removed_sql = _rejected_count_sql("earlier", "earlier + own")
    return steps.select(
        "part",
        F.transform("numbers", lambda idx: F.get(F.lit(names), idx)).alias(
            "filter_order"
        ),
        "step",
        F.get(F.lit(names), "number").alias("filter"),
        F.expr("survivors[0][earlier + own] AS kept"),
        F.expr(f"{removed_sql} AS removed"),
        F.expr(f"{_rejected_count_sql(0, 'own')} - {removed_sql} AS redundant"),
        F.expr(
            f"{_rejected_count_sql(f'{full_mask} - own', full_mask)} AS unique_fails"
        ),
        *(
            F.expr(_rejected_count_sql("earlier", "earlier + own", row)).alias(
                f"{label}_lost"
            )
            for row, label in enumerate(labels, 1)
        ),
        F.expr("shapley[number] AS shapley"),
    )


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count the set bits at each position for each row of unsigned 32-bit words.

    A carry-save adder reduces three words to a sum word and a carry word, for all bits in parallel.
    Sums are reduced until at most two remain, and carries move to the next round with twice the
    weight. At most two words per binary digit of the result are therefore unpacked into bits.
    """
    counts = np.zeros((len(words), _WORD_BITS), np.int64)
    weight = 1
    while words.shape[1]:
        carries = [words[:, :0]]
        while third := words.shape[1] // 3:
            a, b, c, rest = np.split(words, [third, 2 * third, 3 * third], axis=1)
            half_sum = a ^ b
            carries.append(a & b | half_sum & c)
            words = np.hstack([half_sum ^ c, rest])
        counts += weight * (words[:, :, None] >> _BITS & 1).sum(axis=1, dtype=np.int64)
        words, weight = np.hstack(carries), 2 * weight
    return counts


def _survival_bitmask(failures: Sequence[Column]) -> Column:
    """Build the survival bitmask. A failed filter clears the bit of every subset containing it."""
    masks = []
    for idx, failed in enumerate(failures):
        failure_mask = sum(
            1 << subset for subset in range(_WORD_BITS) if not subset >> idx & 1
        )
        masks.append(F.when(failed, failure_mask).otherwise((1 << _WORD_BITS) - 1))
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks)


def _count_survivors(_: int, rows: pa.Table) -> list:
    parts = pc.dictionary_encode(rows["part"].combine_chunks(), null_encoding="encode")
    part_codes = parts.indices.to_numpy()
    order = np.argsort(part_codes)
    masks = np.array(
        [column.to_numpy()[order] for column in rows.columns[1:]], np.uint32
    )
    bounds = pairwise([*np.flatnonzero(run_start_mask(part_codes[order])), len(order)])
    counts = np.array(
        [positional_popcount(masks[:, start:stop]).ravel() for start, stop in bounds]
    )
    return [parts.dictionary, *counts.T]


def _rejected_count_sql(
    subset_before: int | str, subset_after: int | str, row: int = 0
) -> str:
    return f"(survivors[{row}][{subset_before}] - survivors[{row}][{subset_after}])"


def _generate_step_structs(num_filters: int) -> Iterator[str]:
    """Yield SQL structs of (ordering, step, filter index, filter bit, mask of earlier filters)."""
    for order in permutations(range(num_filters)):
        for step, filter_idx in enumerate(order):
            earlier_mask = sum(1 << idx for idx in order[:step])
            order_sql = f"array({', '.join(map(str, order))})"
            yield f"({order_sql}, {step + 1}, {filter_idx}, {1 << filter_idx}, {earlier_mask})"


def _shapley_value_sql(num_filters: int, filter_idx: int) -> str:
    """Build the SQL expression for a filter's Shapley value, scaled by n! for n filters.

    A subset of k other filters is exactly the set of predecessors in k! (n - 1 - k)! orderings.
    """
    terms = []
    for subset in range(1 << num_filters):
        if not subset >> filter_idx & 1:
            weight = factorial(subset.bit_count()) * factorial(
                num_filters - 1 - subset.bit_count()
            )
            terms.append(
                f"{weight} * {_rejected_count_sql(subset, subset | 1 << filter_idx)}"
            )
    return " + ".join(terms)
