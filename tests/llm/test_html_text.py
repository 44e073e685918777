"""Test main-text extraction. Pages and reader comments are synthetic, some deliberately malformed."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.html_blocks import extract_page_blocks
from shelfrank.llm.html_text import extract_main_text
from shelfrank.llm.main_blocks import main_text
from shelfrank.llm.page_groups import SENTENCE_ENDS
from shelfrank.llm.suffix_array import (
    count_distinct_pages,
    assign_run_ids,
    build_suffix_array,
)
from shelfrank.sources.literal import literal_table
from tests.llm.corpus import make_text, with_clashing_columns, words_of, write_table
from tests.support import assert_same_rows, physical_plan, collect_rows

PAGES_DDL = "page_id bigint, url string, html string"


def run_extraction(spark, pages: list[tuple[str, str]]) -> list[str]:
    pages_df = literal_table(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGES_DDL
    )
    texts_df = extract_main_text(pages_df).select("page_id", "text")
    return [text for _, text in sorted(collect_rows(texts_df))]


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page with an article, a menu, a rotating ad and two notices, but no semantic markup."""
    menu = "".join(f"<div>{word}</div>" for word in make_text(-1, 6).split())
    body = "".join(f"<p>{paragraph}" for paragraph in [*paragraphs, make_text(-2, 12)])
    ad = make_text(1000 + page_id % 5, 10)
    sections = {"a": menu, "b": ad, "c": body}
    return "".join(
        f"<div class={name}>{section}</div>" for name, section in sections.items()
    ) + make_text(-3)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, np.uint64)).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=14), min_size=1, max_size=6), st.integers(1, 5))
def test_repeats_are_counted_by_distinct_pages(pages, length):
    stream = "".join(f"{page}{page_id}" for page_id, page in enumerate(pages))
    page_ids = np.repeat(np.arange(len(pages)), [len(page) + 1 for page in pages])
    starts = np.arange(max(len(stream) - length + 1, 0))
    tokens = np.array(list(map(ord, stream)), np.uint64)
    run_ids = assign_run_ids(tokens, starts, np.full(len(starts), length))
    counts = count_distinct_pages(run_ids, page_ids[starts])[run_ids]
    runs = [stream[start : start + length] for start in starts]
    assert counts.tolist() == [
        max(sum(run in page for page in pages), 1) for run in runs
    ]
    assert len(set(zip(runs, run_ids))) == len(set(runs)) == len(set(run_ids))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("a<b>b</b> \n\t&nbsp;c<br/>d<P>e", ["ab c", "d", "e"]),
        (
            "&amp;lt; &#233;&#x1F45F; &bogus; 1 < 2 > 0",
            ["&lt; é\U0001f45f &bogus; 1 < 2 > 0"],
        ),
        (
            '<!DOCTYPE x><title>t</title><SCRIPT>"</p>"</script >a<!-- <p> -->b<style>c',
            ["ab"],
        ),
        ("<p title='a > b' x=it's>text</q></div><p", ["text"]),
        (f"&#{'9' * 5000};", ["�"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("kept" + "<a b='" * 20_000, ["kept"]),
    ],
    ids=range(7),
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_page_blocks(page)] == texts


def test_removes_non_repeated_boilerplate_using_markup(spark):
    layout = "<header>site</header><nav>menu</nav>{}<aside>more</aside><footer>legal</footer>"
    content = (
        "<h1>Title</h1><div class='ad-slot'>buy</div>"
        "<p>One <a href=x>link</a><span hidden>!</span> here"
        "<form>mail</form><p>Two</p><section id=userComments><article>nice</article></section>"
    )
    wrappers = [
        "<p>stray</p><article class='post tag-cookies'>{}</article>",
        "<main>{}</main>",
        "<ul><li><a href=x>home</a></ul><div class=has-sidebar>{}</div>",
    ]
    pages = [
        (f"//{n}.example", layout.format(w.format(content)))
        for n, w in enumerate(wrappers)
    ]
    assert run_extraction(spark, pages) == ["Title\nOne link here\nTwo"] * 3


def test_removes_template_by_repetition_and_keeps_duplicate_articles(spark, tmp_path):
    articles = [[make_text(n + 10, 40), make_text(n + 500, 25)] for n in range(100)]
    articles += [articles[0]] * 50 + [[make_text(900, 40), articles[1][1]]]
    pages = [
        (f"https://www.big.example/{n}", make_non_semantic_page(n, a))
        for n, a in enumerate(articles)
    ]
    pages_df = literal_table(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGES_DDL
    )
    texts_df = queries.page_texts(spark, write_table(tmp_path, "pages", pages_df))
    assert_same_rows(
        texts_df.select("page_id", "text"), enumerate(map("\n".join, articles))
    )


def test_keeps_main_text_despite_misleading_wrappers_and_class_names(spark):
    layouts = {
        "<div class=content-sidebar-wrap><p>{0}</p><div class=sidebar>{1}</div></div>": "{0}",
        "<div class='site sidebar-right'><p>{0}</p><div class=sidebar>{1}</div></div>": "{0}",
        "<form><nav>menu</nav><h1>Title</h1><p>{0}</p><div class=ad>{1}</div></form>": "Title\n{0}",
        "<main><p>{0}</p></main><article><p>{1}</p></article>": "{0}",
        "<main><p>{0}</p><article><p>{1}</p></article></main>": "{0}",
        "<article><h1>Title</h1><p>{1}</p></article><div>{0}</div>": "Title\n{1}",
        "<article><p>{0}<section id=related-work><h2>Work</h2>{1}</section>": "{0}\nWork\n{1}",
        "<article><p>{0}<h2 id=social-impact>Impact</h2><p>{1}": "{0}\nImpact\n{1}",
        "<p>{0} <span class=share-price>42 EUR</span> close.": "{0} 42 EUR close.",
        "<p>{1}</p><div class=comments>{0} {0}</div>": "{1}",
        "<article></article><div class=ad>{1}</div><footer>{0}</footer>": "",
    }
    pages, expected = [], []
    for layout_id, (layout, expected_template) in enumerate(layouts.items()):
        for host in ["one"] + ["six"] * 6:
            paragraphs = make_text(len(pages), 50), make_text(1000 + len(pages), 10)
            pages.append((f"//{host}.{layout_id}.example", layout.format(*paragraphs)))
            expected.append(expected_template.format(*paragraphs))
    assert run_extraction(spark, pages) == expected


def test_removes_in_article_notices_for_any_host_size_and_keeps_quotations(spark):
    shared_text = make_text(-1, 14)
    host_cases = [(3, 3, "p", False), (4, 4, "p", False), (100, 79, "p", False)]
    host_cases += [(100, 3, "div", False), (100, 20, "p", True)]
    pages, expected = [], []
    for host, (n_pages, n_shared, tag, is_kept) in enumerate(host_cases):
        for n in range(n_pages):
            first = make_text(n, 30)
            last = make_text(n + 500, 30)
            shared_html = f"<{tag}>{shared_text}</{tag}>" * (n < n_shared)
            pages.append(
                (
                    f"//{host}.example",
                    f"<article><p>{first}</p>{shared_html}<p>{last}</p>",
                )
            )
            expected.append(
                "\n".join([first, *[shared_text] * (is_kept and n < n_shared), last])
            )
    assert run_extraction(spark, pages) == expected


def test_body_selection_breaks_ties_by_document_order(spark):
    # The sections tie: the shared one has twice as many words but appears on both pages of its host.
    shared_text = make_text(1, 19)
    unique_texts = [make_text(2, 9), make_text(3, 9)]
    pages = [
        ("//a.example", f"<p>{text}</p><div>{shared_text}</div>")
        for text in unique_texts
    ]
    pages += [
        ("//b.example", f"<div>{shared_text}</div><p>{text}</p>")
        for text in unique_texts
    ]
    assert run_extraction(spark, pages) == unique_texts + [
        f"{shared_text}\n{text}" for text in unique_texts
    ]


def brute_force_page_results(pages: list[tuple[str, str]]) -> list[tuple]:
    """Compute each page's result from page counts of all substrings, without suffix arrays or groups."""
    streams, page_counts = [], Counter()
    for host, page in pages:
        stream = []
        for block_id, block in enumerate(extract_page_blocks(page)):
            sentences = map(words_of, re.split(f"[{SENTENCE_ENDS}]", block.text))
            stream += [
                (block_id, tuple(token))
                for token in ([block.slot], *sentences)
                if token
            ]
        tokens = [token for _, token in stream]
        spans = ((a, b) for b in range(len(stream) + 1) for a in range(b))
        runs = {(a, b): (host, *tokens[a:b]) for a, b in spans}
        page_counts.update(set(runs.values()))
        streams.append((stream, runs))

    results = []
    for (host, page), (stream, runs) in zip(pages, streams):
        long_run_counts = {
            span: page_counts[run]
            for span, run in runs.items()
            if sum(map(len, run[1:])) >= 8
        }
        block_stats = []
        for block_id, block in enumerate(extract_page_blocks(page)):
            word_page_counts = sorted(
                max(
                    [n for (a, b), n in long_run_counts.items() if a <= position < b],
                    default=1,
                )
                for position, (token_block_id, token) in enumerate(stream)
                for _ in token
                if token_block_id == block_id
            )
            slot_page_count = page_counts[host, (block.slot,)]
            block_stats.append(
                (
                    block,
                    len(word_page_counts),
                    word_page_counts[len(word_page_counts) // 4],
                    slot_page_count,
                )
            )
        results.append(main_text(block_stats))
    return results


def test_random_pages_match_brute_force_with_and_without_host_splitting(spark):
    rng = random.Random(7)
    shared_sentences = [make_text(n, rng.randint(1, 12)) for n in range(8)]

    def make_block() -> str:
        unique_sentences = (
            make_text(rng.random(), rng.randint(0, 9)) for _ in range(rng.randint(1, 3))
        )
        text = ". ".join(
            rng.choice([*shared_sentences, *[sentence] * 5])
            for sentence in unique_sentences
        )
        return "<{0}>{1}</{0}>".format(rng.choice(["p", "p", "div", "li"]), text)

    def make_page() -> str:
        return "".join(make_block() for _ in range(rng.randint(0, 7)))

    pages = [(f"//{rng.choice('aaaabbc')}.example", make_page()) for _ in range(300)]
    expected = [
        (n, *result) for n, result in enumerate(brute_force_page_results(pages))
    ]
    assert sum(row[-1] for row in expected) > 100
    pages_df = literal_table(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGES_DDL
    )
    for group_bytes in (1 << 30, 1 << 13):
        assert_same_rows(
            extract_main_text(pages_df, group_bytes=group_bytes).drop("url"), expected
        )


def test_host_splitting_preserves_exact_repeat_counts(spark, like_a_cluster):
    # Text must appear on two pages to count as repeated, so only the last ad is kept.
    ads = [make_text(1, 12)] * 30 + [make_text(2, 12)] * 29 + [make_text(3, 12)] * 2
    ads += [make_text(4, 12)] + [""] * 238
    rows = [
        (n, "//hot.example", f"<i>{ad}</i><p>{make_text(n + 9)}")
        for n, ad in enumerate(ads)
    ]
    texts_df = extract_main_text(literal_table(spark, rows, PAGES_DDL), group_bytes=1)
    with_partition_df = texts_df.select("page_id", "text", F.spark_partition_id())
    _, texts, partition_ids = zip(*sorted(collect_rows(with_partition_df)))
    expected_ads = [""] * 61 + ads[61:]
    assert list(texts) == [
        f"{ad}\n{make_text(n + 9)}".strip() for n, ad in enumerate(expected_ads)
    ]
    assert max(np.bincount(partition_ids)) < 120
    # Pages are parsed and shuffled once, regardless of how many steps read them.
    plan = physical_plan(with_partition_df).split("== Initial Plan ==")[0]
    assert plan.count("MapInArrow") == 1 and "ReusedExchange [route" in plan


def test_removes_ad_on_two_pages_of_large_host_for_any_group_size(spark):
    ads = [make_text(5000 + n // 2, 12) for n in range(1000)]
    rows = [
        (n, "//hot.example", f"<i>{ad}</i><p>{make_text(n)}")
        for n, ad in enumerate(ads)
    ]
    pages_df = literal_table(spark, rows, PAGES_DDL)
    for group_bytes in (1 << 30, 1 << 18, 1 << 14):
        texts_df = extract_main_text(pages_df, group_bytes=group_bytes).select(
            "page_id", "text", "n_repeated"
        )
        assert_same_rows(texts_df, [(n, make_text(n), 1) for n in range(1000)])


def test_page_boundary_does_not_extend_run_in_split_host(spark):
    # Including its slot token, the last line is one token short of the minimum repeat length.
    texts = [f"{make_text(n)} {n}\n{make_text(99, 6)}" for n in range(20)] + [
        "",
        "short",
    ]
    rows = [
        (n, "//a.example", "<p>" + t.replace("\n", "</p>")) for n, t in enumerate(texts)
    ]
    result = extract_main_text(literal_table(spark, rows, PAGES_DDL), group_bytes=1)
    assert_same_rows(result.select("page_id", "text"), list(enumerate(texts)))


def test_returns_one_row_per_edge_case_page(spark):
    long_text = make_text(1, 200_000)
    rows = [(1, None, None), (2, "junk", ""), (3, None, "<p>!")] + [
        (4, "//b.test", make_text(2))
    ] * 5
    rows += [
        (None, "//a.test", f"<p>{long_text}"),
        (5, "//a.test", "<br>"),
        (6, "//a.test", "?"),
    ]
    pages_df = with_clashing_columns(literal_table(spark, rows, PAGES_DDL))
    pages_df = pages_df.withColumn("text", F.lit(1))
    expected = [(n, url, re.sub("<.*?>", "", page or "")) for n, url, page in rows]
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "url", "text"), expected
    )
    assert extract_main_text(pages_df.filter("false")).isEmpty()


def test_extracts_sample_articles_in_full(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_rows(
        queries.read_table(spark, medium_dir, "pages")
    ):
        blocks = re.split("<.*?>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        [row[:4] for row in collect_rows(queries.page_texts(spark, medium_dir))],
        expected,
    )
