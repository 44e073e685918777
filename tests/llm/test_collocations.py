"""Test the FM-index and collocation mining against brute-force reference counts."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.collocations import (
    count_phrases,
    score_collocations,
    select_top_collocations,
)
from shelfrank.llm.fm_index import FMIndex
from shelfrank.sources.literal import literal_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    with_clashing_columns,
    write_table,
)
from tests.support import assert_same_rows, assert_scalable_plan, collect_rows

COUNTS_DDL = "lang string, phrase string, count bigint, left_extended bigint, right_extended bigint"


def reference_counts(rows: list[tuple], min_count: int) -> dict[tuple, tuple]:
    counts = Counter()
    left = Counter()
    right = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for start in range(len(words)):
                for stop in range(start + 1, min(start + 4, len(words)) + 1):
                    counts[lang, words[start:stop]] += 1
                    left[lang, words[start:stop]] += start > 0
                    right[lang, words[start:stop]] += stop < len(words)
    return {
        key: (n, left[key], right[key]) for key, n in counts.items() if n >= min_count
    }


def reference_top_phrases(counts: dict[tuple, tuple], limit: int) -> list[tuple]:
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), (count, *_) in counts.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if stop - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:stop]][0]
    }
    rows = []
    for (lang, words), (count, *extension_counts) in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            splits = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                [counts[lang, part][0] for part in split] for split in splits
            ]
            weakest = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
            score = 2_000_000 * count // sum(weakest)
            total = counts[lang, ()][0]
            rows.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    *weakest,
                    total,
                    score,
                    *extension_counts,
                )
            )
    ranks, ranked = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[6], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        ranked.append((*row, ranks[row[0]]))
    return [row for row in ranked if row[-1] <= limit]


@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 3, 2**20]), max_size=60), st.integers(1, 5)
)
def test_fm_index_enumerates_each_ngram_once_in_both_directions(words, depth):
    def count_ngrams(length: int) -> list:
        windows = zip(*(words[offset:] for offset in range(length)))
        return sorted(Counter(window for window in windows if 0 not in window).items())

    def decode_ngrams(ngrams, parents: list, left: bool) -> list:
        pairs = zip(ngrams.parents.tolist(), ngrams.words.tolist())
        return [
            (word, *parents[i]) if left else (*parents[i], word) for i, word in pairs
        ]

    index = FMIndex(np.array([0, *words]), depth)
    phrases = [()]
    for length, level in enumerate(index.levels(), 1):
        phrases = decode_ngrams(level.ngrams, phrases, left=False)
        assert sorted(zip(phrases, level.ngrams.counts)) == count_ngrams(length)
        left_extended = decode_ngrams(level.left, phrases, left=True)
        assert sorted(zip(left_extended, level.left.counts)) == count_ngrams(length + 1)
        if length < depth:
            two_sided = index.extend_right(level.left)
            actual = zip(
                decode_ngrams(two_sided, left_extended, left=False), two_sided.counts
            )
            assert sorted(actual) == count_ngrams(length + 2)


def test_sample_corpus_collocations_match_reference(spark, medium_dir):
    rows = collect_rows(
        queries.read_table(spark, medium_dir, "documents").select("lang", "text")
    )
    expected = [
        (row[0], row[-1], *row[1:-1])
        for row in reference_top_phrases(reference_counts(rows, 30), 2000)
    ]
    actual = queries.phrase_collocations(spark, medium_dir)
    assert len(expected) > 100
    assert_same_rows(actual, expected)
    assert actual.columns[:8] == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert_scalable_plan(actual)


def test_edge_cases_and_ties_with_small_shards_and_low_fan_out(spark, like_a_cluster):
    rng = random.Random(1)
    phrases = [
        "New York",
        "new york city",
        "la la la",
        "É é",
        "￿ z",
        "\U0001f45f z",
        "a b",
    ]
    separators = [" ", " ", "\t", "  ", ". ", "!", "\r\n", "\v", ",,"]
    langs = ["en", "en", "", None, "und", "two\nlines"]
    texts = (
        "".join(rng.choice(phrases) + rng.choice(separators) for _ in range(20))
        for _ in range(90)
    )
    rows = [(rng.choice(langs), text) for text in texts]
    rows += [("xx", text) for _, text in edge_case_rows("the very end. " * 3)] + [
        ("silent", "...")
    ]
    docs = with_clashing_columns(literal_table(spark, rows, "lang string, text string"))
    counts = count_phrases(
        docs.repartition(3), min_count=3, shard_bytes=8000, fan_out=4
    )
    expected = reference_counts(rows, 3)
    assert_same_rows(
        counts, [(lang, " ".join(w), *n) for (lang, w), n in expected.items()]
    )
    assert_same_rows(
        select_top_collocations(score_collocations(counts), 25),
        reference_top_phrases(expected, 25),
    )


def test_language_total_includes_shards_with_only_rare_words(spark):
    rows = [("en", "a b. " * 40), *(("en", f"x{n} y{n}") for n in range(9))]
    docs = literal_table(spark, rows, "lang string, text string")
    counts = count_phrases(docs, shard_bytes=1).select("phrase", "count")
    assert_same_rows(counts, [("", 98), ("a", 40), ("b", 40), ("a b", 40)])


def test_scores_are_exact_when_products_overflow_int64(spark):
    large = 2**62
    freqs = {"": large + 9, "a": large + 1, "b": large + 2, "c": large, "a b": large}
    freqs |= {"b c": large // 5 * 5, "a b c": large // 5 * 4}
    counts = literal_table(
        spark, [("en", *entry, 0, 0) for entry in freqs.items()], COUNTS_DDL
    )
    expected = reference_top_phrases(
        {("en", tuple(p.split())): (n, 0, 0) for p, n in freqs.items()}, 5
    )
    assert [row[1] for row in expected] == ["a b", "a b c"]
    assert_same_rows(select_top_collocations(score_collocations(counts), 5), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", make_documents(spark, []))
    assert collect_rows(queries.phrase_collocations(spark, data_dir)) == []
