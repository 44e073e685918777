"""Collocation extraction: find phrases such as names, idioms and fixed expressions.

1. Texts are tokenized into word ids once and stored in shards.
2. Most n-grams are rare. A prefilter (`Sieve`) of corpus-wide hashed counts tells each shard which
   of its n-grams can't reach the minimum count. It has no false negatives.
3. Each shard is indexed independently. Its FM-index enumerates each candidate n-gram once, with its
   count and its left and right extensions, and never extends a pruned interval.
4. Counts are hash-partitioned by the full phrase and summed, so that no word, phrase or language
   causes skew. This aggregation compares phrases as bytes, so the counts are exact.
"""

from collections import defaultdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.fm_index import FMIndex, Ngrams
from shelfrank.llm.support.arrays import mix64, run_start_mask
from shelfrank.llm.support.batches import (
    to_bytes_list,
    map_cogroups,
    map_groups,
    map_packed_rows,
    map_shards,
)
from shelfrank.llm.support.parcels import (
    FAN_OUT,
    SHUFFLE_BLOCK_DDL,
    PackedShuffle,
    pack_numbers,
    unpack,
    unpack_numbers,
)
from shelfrank.llm.support.sieve import Sieve
from shelfrank.llm.support.tables import assign_block, shuffle_partitions
from shelfrank.llm.support.word_ids import (
    BREAK_TOKEN,
    build_lowercase_table,
    encode_words,
    hash_words,
)
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.storage.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    release,
)

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

_TRANSLATION_TABLE = build_lowercase_table(spaces=b"\t", breaks=b".,;:!?\n\v\f\r")
_SPACE, _LINE_FEED = (
    pa.scalar(separator, pa.large_binary()) for separator in (b" ", b"\n")
)
_SHARDS_DDL = (
    "route bigint, size bigint, langs array<binary>, vocabulary binary, text binary"
)
_PHRASE_COUNTS_DDL = "lang binary, phrase binary, count bigint, left_extended bigint, right_extended bigint"
_PHRASE_KEYS = ["lang", "phrase"]
_MERGE_FAN_IN = 256


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    shard_bytes: int = 4 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Count phrases in `text` per `lang`, keeping those that occur at least `min_count` times.

    A-Z is lowercased. Text is split into segments at line breaks and any of `.,;:!?`, and segments
    into words at spaces and tabs. A `phrase` is up to `max_words` consecutive words of a segment,
    joined by spaces. Its `count` within its `lang` includes overlapping occurrences;
    `left_extended` and `right_extended` count the occurrences with another word on that side.
    The count of the empty phrase is the language's total word count.

    A null language becomes `UNKNOWN_LANGUAGE`. Null or empty text has no words, and text is never
    truncated. Duplicate rows are each counted, ids and other columns are ignored, and empty input
    gives an empty result. `shard_bytes` and `fan_out` tune performance and don't affect the result.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    docs = docs.select(lang.alias("lang"), F.col("text").cast("string"))
    tokenized = materialize(
        map_shards(docs, "text", _tokenize, _SHARDS_DDL, shard_bytes)
    )
    num_shards, num_words = tokenized.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    shards = tokenized.drop("size")
    num_partitions = max(num_shards, shuffle_partitions(docs))

    sieve = Sieve.sized(num_partitions, num_words * max_words, min_count, fan_out)
    phrase_hashes = map_packed_rows(
        shards, partial(_emit_phrase_hashes, sieve, max_words), SHUFFLE_BLOCK_DDL
    )
    shard_filters = materialize_with_shuffle_cleanup(sieve.answers(phrase_hashes))

    shuffle = PackedShuffle(num_partitions, fan_out)
    count_shard = partial(_count_candidate_phrases, sieve, shuffle, max_words)
    partial_counts = map_cogroups(
        shards, shard_filters, ["route"], count_shard, SHUFFLE_BLOCK_DDL
    )
    counts = map_groups(
        shuffle.deliver(partial_counts),
        ["route"],
        partial(_sum, min_count),
        _PHRASE_COUNTS_DDL,
    )
    counts = materialize_with_shuffle_cleanup(
        counts.withColumns({key: F.col(key).cast("string") for key in _PHRASE_KEYS})
    )
    release(tokenized, shard_filters)
    return counts


def score_collocations(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score the phrases of two or more words in the output of `count_phrases`.

    Each split point divides a phrase into two parts with counts `left_count` and `right_count`.
    Its `score` is their Dice coefficient in millionths, rounded down, using exact arithmetic. The
    lowest-scoring split is kept, with ties going to the first. A phrase is excluded if one longer
    phrase containing it accounts for at least `nested_percent` percent of its count.
    `total_words` is the language's total word count.
    """
    splits = (
        counts.withColumn("words", F.array_size(F.split("phrase", " ")))
        .filter("words > 1")
        .withColumn("cut", F.expr("explode(sequence(1, words - 1))"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    )
    for side in ("left", "right"):
        side_counts = counts.selectExpr(
            "lang", f"phrase AS `{side}`", f"count AS {side}_count"
        )
        splits = lookup_join(splits, side_counts, ["lang", side])
    dice_expr = f"{_cast_to_decimal('count')} * {2 * SCORE_SCALE} DIV ({_cast_to_decimal('left_count')} + right_count)"
    splits = materialize(splits.withColumn("score", F.expr(dice_expr)))

    # Checking one-word extensions is enough: each is at least as frequent as its own extensions.
    nested_phrases = union_all(
        splits.filter(f"cut = {split_at}")
        .filter(
            f"{_cast_to_decimal('count')} * 100 >= {_cast_to_decimal(f'{side}_count')} * {nested_percent:d}"
        )
        .selectExpr("lang", f"`{side}` AS phrase")
        for side, split_at in (("left", "words - 1"), ("right", "1"))
    )
    score_window = Window.partitionBy(*_PHRASE_KEYS).orderBy("score", "cut")
    min_score_splits = splits.withColumn(
        "nth", F.row_number().over(score_window)
    ).filter("nth = 1")
    word_totals = counts.filter("phrase = ''").selectExpr(
        "lang", "count AS total_words"
    )
    return lookup_join(
        min_score_splits.join(nested_phrases, _PHRASE_KEYS, "left_anti"),
        word_totals,
        ["lang"],
    ).select(
        *(*_PHRASE_KEYS, "count", "left_count", "right_count", "total_words", "score"),
        *("left_extended", "right_extended"),
    )


def select_top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return each language's top phrases, with a 1-based `rank` by score, count and phrase bytes.

    Per-block top-k lists are merged in stages, so that no single task sorts a whole language.
    """
    rank_window = Window.partitionBy("lang", "block").orderBy(
        F.desc("score"), F.desc("count"), "phrase"
    )
    block_counts = [shuffle_partitions(scored)]
    while block_counts[-1] > 1:
        block_counts.append(max(block_counts[-1] // _MERGE_FAN_IN, 1))
    for num_blocks in block_counts:
        scored = scored.withColumn("block", assign_block("phrase", F.lit(num_blocks)))
        scored = scored.withColumn(
            "rank", F.row_number().over(rank_window).cast("long")
        )
        scored = scored.filter(F.col("rank") <= limit)
    return scored.drop("block")


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS decimal(20))"


class _Shard(NamedTuple):
    """A tokenized shard: `text` as word ids, plus the word, language and hash for each id.

    Each language has a disjoint id range, starting with an unused id reserved for the empty word.
    """

    text: np.ndarray
    words: pa.Array
    langs: pa.DictionaryArray
    hashes: np.ndarray

    @classmethod
    def opened(cls, langs: list[bytes], vocabulary: bytes, text: bytes) -> "_Shard":
        word_bytes = zstandard.decompress(vocabulary).split(b" ")
        words = pa.array(word_bytes, pa.large_binary())
        lang_indices = np.cumsum(pc.binary_length(words).to_numpy() == 0) - 1
        hashes = hash_words(word_bytes) + mix64(hash_words(langs))[lang_indices]
        word_langs = pa.DictionaryArray.from_arrays(
            lang_indices, pa.array(langs, words.type)
        )
        return cls(unpack_numbers(text)[0], words, word_langs, hashes)

    def keys(self, ids: np.ndarray) -> pa.Array:
        """Return a key for each id: its language and word, separated by a line feed."""
        langs = self.langs.take(ids).dictionary_decode()
        return pc.binary_join_element_wise(langs, self.words.take(ids), _LINE_FEED)


def _tokenize(number: int, rows: pa.Table) -> list:
    texts_by_lang = defaultdict(list)
    for lang, text in zip(to_bytes_list(rows["lang"]), to_bytes_list(rows["text"])):
        texts_by_lang[lang].append(text)

    ids, words = [], []
    for texts in texts_by_lang.values():
        local_ids, vocabulary = encode_words(
            b"\n".join(texts).translate(_TRANSLATION_TABLE).replace(b"\n", BREAK_TOKEN)
        )
        ids.append(np.where(local_ids > 0, local_ids + len(words), 0))
        words += [b"", *vocabulary[1:].to_numpy(zero_copy_only=False)]
    text = np.concatenate(ids)
    vocabulary = zstandard.compress(b" ".join(words))
    return [
        [number],
        [np.count_nonzero(text)],
        [list(texts_by_lang)],
        [vocabulary],
        pack_numbers([text]),
    ]


def _emit_phrase_hashes(sieve: Sieve, max_words: int, number: int, *stored) -> list:
    """Hash every phrase occurrence in a shard and return the shuffle blocks for the prefilter."""
    shard = _Shard.opened(*stored)
    text = np.append(shard.text, 0)
    positions = np.flatnonzero(shard.text)
    hashes = [shard.hashes[text[positions]]]
    for _ in range(1, max_words):
        has_next_word = text[positions + 1] > 0
        positions = positions[has_next_word] + 1
        hashes.append(mix64(hashes[-1][has_next_word]) + shard.hashes[text[positions]])
    return sieve.report(number, np.concatenate(hashes))


def _count_candidate_phrases(
    sieve: Sieve,
    parcels: PackedShuffle,
    max_words: int,
    row: pa.Table,
    answer: pa.Table,
) -> list:
    """Return shuffle blocks of counts for prefiltered phrases and each language's empty phrase."""
    shard_id, *shard_fields = row.to_pylist()[0].values()
    shard = _Shard.opened(*shard_fields)
    shard_filter = sieve.opened(answer)
    lang_indices = shard.langs.indices.to_numpy()
    empty_word_ids = np.flatnonzero(run_start_mask(lang_indices))
    word_totals = np.bincount(
        lang_indices[shard.text[shard.text > 0]], minlength=len(empty_word_ids)
    )
    keys = [shard.keys(empty_word_ids)]
    hashes = [shard.hashes[empty_word_ids]]
    counts = [np.outer([1, 0, 0], word_totals)]

    def select_candidates(ngrams: Ngrams) -> np.ndarray:
        ngram_hashes = shard.hashes[ngrams.words]
        if len(hashes) > 1:
            ngram_hashes += mix64(hashes[-1][ngrams.parents])
        candidates = sieve.passing(shard_filter, ngram_hashes)
        hashes.append(ngram_hashes[candidates])
        return candidates

    for ngrams, left, right in FMIndex(shard.text, max_words).levels(select_candidates):
        if len(keys) == 1:
            keys.append(shard.keys(ngrams.words))
        else:
            key_parts = keys[-1].take(ngrams.parents), shard.words.take(ngrams.words)
            keys.append(pc.binary_join_element_wise(*key_parts, _SPACE))
        extension_counts = (
            _sum_extension_counts(side, len(ngrams.counts)) for side in (left, right)
        )
        counts.append(np.array([ngrams.counts, *extension_counts], np.int64))
    buckets = np.concatenate(hashes) % parcels.targets
    return parcels.pack(
        shard_id, buckets, list(np.hstack(counts)), pa.concat_arrays(keys)
    )


def _sum_extension_counts(extensions: Ngrams, num_parents: int) -> np.ndarray:
    return np.bincount(extensions.parents, extensions.counts, num_parents)


def _sum(min_count: int, bucket: pa.Table) -> list:
    partial_counts, keys = unpack(bucket)
    encoded_keys = keys.dictionary_encode()
    sums = [
        np.bincount(encoded_keys.indices.to_numpy(), counts).astype(np.int64)
        for counts in partial_counts
    ]
    frequent_indices = np.flatnonzero(sums[0] >= min_count)
    key_parts = pc.split_pattern(
        encoded_keys.dictionary.take(frequent_indices), "\n", max_splits=1, reverse=True
    )
    return [
        pc.list_element(key_parts, 0),
        pc.list_element(key_parts, 1),
        *(s[frequent_indices] for s in sums),
    ]
