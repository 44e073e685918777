"""Test license scanning. Notices are deliberately modified, and the surrounding text is synthetic."""

import random
import re
from itertools import permutations

import pytest

from shelfrank.llm import license_templates, queries
from shelfrank.llm.licenses import (
    GRAM,
    UNKNOWN_LICENSE,
    WINDOW,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from shelfrank.llm.support.words import split_words
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

TEMPLATES = [
    (name, re.sub(r"[][]", "", template))
    for name, template in license_templates.TEMPLATES
]


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(license_templates.TEMPLATES)
    return lambda *texts: index.scan(texts, 0.8)


def test_shared_substring_guarantees_shared_fingerprint():
    rng = random.Random(0)
    for _ in range(200):
        a, b, c, d, shared = (
            "".join(rng.choices("abcde", k=GRAM + WINDOW - 1)) for _ in range(5)
        )
        first, second = (
            winnow(split_words([prefix + shared + suffix]))[0]
            for prefix, suffix in ((a, b), (c, d))
        )
        assert set(first) & set(second)


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(1)
    for _ in range(200):
        pattern = rng.choices(range(4), k=12)
        text = rng.choices(range(4), k=25)
        scores = [[0] * 26 for _ in range(13)]
        for i, a in enumerate(pattern, 1):
            for j, b in enumerate(text, 1):
                diagonal = scores[i - 1][j - 1] + (2 if a == b else -1)
                scores[i][j] = max(
                    0, diagonal, scores[i - 1][j] - 1, scores[i][j - 1] - 1
                )
        assert align(pattern, text, -12, 25)[0].score == max(map(max, scores))
    assert align([1, 2], [0, 0, 0, 1, 2], -2, 2) == []


def test_identifies_and_locates_each_template(scan):
    for name, template in TEMPLATES:
        text = f"\U0001f45f {make_text(1)}\n{template.upper()}\n{make_text(2)}"
        for content, [(matched_name, coverage, start, end)] in zip(
            (text, template), scan(text, template)
        ):
            assert (matched_name, coverage) == (name, 1)
            assert words_of(content[start:end]) == words_of(template)


def test_coverage_is_fraction_of_template_words_matched(scan):
    tokens = words_of(TEMPLATES[0][1])
    edited = ["zzz" if n % 20 == 10 else word for n, word in enumerate(tokens)]
    text = "\n * ".join(
        [*edited[:40], "as", "we", "agreed", *edited[40:95], *edited[100:]]
    )
    [[(name, coverage, start, end)]] = scan(text)
    assert (name, start, end) == ("MIT", 0, len(text))
    assert coverage == pytest.approx(1 - (edited.count("zzz") + 5) / len(tokens))
    assert scan(" ".join(tokens[:12]), "All rights", "reserved") == [[], [], []]
    [[(name, coverage, *_)]] = scan(" ".join(tokens[:80]))
    assert (name, coverage) == ("MIT", 80 / len(tokens))


@pytest.mark.parametrize(
    "name, warranty",
    [
        ("MIT", "The Software is provided"),
        ("BSD-2-Clause", "This software is provided"),
        ("BSD-3-Clause", "This software is provided"),
        ("GPL-2.0", "This program is distributed"),
        ("GPL-3.0", "This program is distributed"),
        ("LGPL-2.1", "This program is distributed"),
        ("AGPL-3.0", "This program is distributed"),
    ],
)
def test_reports_partial_coverage_for_grant_without_warranty_disclaimer(
    scan, name, warranty
):
    full_text = next(
        template for template_name, template in TEMPLATES if template_name == name
    )
    grant = full_text[: full_text.index(warranty)]
    text = f"{make_text(1)}\n{grant}\n{make_text(2)}"
    [[(matched_name, coverage, start, end)]] = scan(text)
    assert (matched_name, coverage) == (
        name,
        len(words_of(grant)) / len(words_of(full_text)),
    )
    assert words_of(text[start:end]) == words_of(grant)


def test_partial_matches_do_not_override_adjacent_full_notices(scan):
    pairs = random.Random(2).sample(list(permutations(TEMPLATES, 2)), 200)
    results = scan(*(f"{a}\n{b}" for (_, a), (_, b) in pairs))
    expected = [[(a, 1), (b, 1)] for (a, _), (b, _) in pairs]
    assert [[match[:2] for match in matches] for matches in results] == expected


def test_repeated_and_adjacent_notices_are_all_reported(scan):
    [matches] = scan("All rights reserved. " * 50 + "Released under the MIT License.")
    assert [start for _, _, start, _ in matches] == list(range(0, 21 * 51, 21))


def test_scans_edge_case_rows_and_overwrites_conflicting_columns(spark):
    docs = with_clashing_columns(
        make_documents(spark, edge_case_rows("Licensed under CC BY-SA 4.0"))
    )
    scanned_df = scan_licenses(docs).select("doc_id", "licenses.license", "end")
    assert_same_rows(
        scanned_df,
        [(n, ["CC-BY-SA-4.0"] * (n == -6), "mine") for n, _ in edge_case_rows()],
    )
    assert scan_licenses(docs.filter("false")).isEmpty()
    assert scan_licenses(docs, templates=[]).filter("size(licenses) > 0").isEmpty()
    with pytest.raises(ValueError, match="under 11 letters"):
        scan_licenses(docs, [("MIT", "MIT")])


def test_finds_exact_notices_in_sample_corpus(spark, medium_dir):
    doc_rows = collect_rows(
        queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            name,
            1.0,
            text.index(template),
            text.index(template) + len(template) - 1,
        )
        for doc_id, text in doc_rows
        for name, template in TEMPLATES
        if template in text
    ]
    rows = collect_rows(queries.license_matches(spark, medium_dir))
    assert len(expected) > 10 and len({row[0] for row in rows}) == len(doc_rows)
    assert_same_rows([row for row in rows if row[1]], expected)


@pytest.mark.parametrize(
    "line, name",
    [
        ("Licensed under the AGPL License.", UNKNOWN_LICENSE),
        ("Licensed under the Apache License, Version 1.1.", UNKNOWN_LICENSE),
        ("Licensed under the Artistic License, Version 2.0.", UNKNOWN_LICENSE),
        ("Licensed under CC BY 3.0.", UNKNOWN_LICENSE),
        (
            "This work is licensed under the GNU Library General Public License, version 2",
            UNKNOWN_LICENSE,
        ),
        ("Distributed under the MIT License.", "MIT"),
        ("// SPDX-License-Identifier: GPL-3.0-only", "GPL-3.0-only"),
    ],
)
def test_license_is_unknown_unless_identifying_words_match(scan, line, name):
    assert [match[0] for match in scan(line)[0]] == [name]


def test_scan_of_edited_notices_matches_exhaustive_alignment(scan):
    class ExhaustiveIndex(TemplateIndex):
        def _candidates(self, words, coverages):
            return [
                (0, template_id, -1000, 1000) for template_id in range(len(TEMPLATES))
            ]

    rng = random.Random(3)
    exhaustive_index = ExhaustiveIndex(license_templates.TEMPLATES)
    for _, template in TEMPLATES:
        tokens = words_of(template)
        # Leave the prefix unedited: a match needs one intact span that fills a winnowing window.
        prefix_length = next(
            n for n in range(9) if len("".join(tokens[:n])) >= GRAM + WINDOW - 1
        )
        for position in rng.sample(
            range(prefix_length, len(tokens)), (len(tokens) + 8) // 12
        ):
            tokens[position] = rng.choice(["", "zzz", f"zzz {tokens[position]}"])
        text = " ".join([make_text(1, 3), *tokens, make_text(2, 3)])
        assert scan(text) == exhaustive_index.scan([text], 0.8)
