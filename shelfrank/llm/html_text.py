"""Extract the main text of web pages by removing boilerplate repeated within each host.

The token streams of a host's pages are concatenated, and a suffix array finds long token runs that
occur on multiple distinct pages. A block's page frequency (spread) is the number of pages that
contain the runs covering it. Outside the article, any repeat is boilerplate, e.g. a rotating ad.
Inside the article, a repeat is a boilerplate notice if it appears in at least three articles and
on most pages that use its template slot. A block with the same page frequency as the page body is
kept, so duplicate articles aren't removed as boilerplate.

Pages are partitioned into groups of roughly equal size: small hosts share a group, and large hosts
span many. Each interval of a group's suffix array represents one run, and page counts are summed
per run across all groups. Page frequencies are therefore exact regardless of partitioning.

Repeat detection can't catch content unique to each page, such as reader comments, and doesn't work
on single-page hosts. Markup heuristics cover those cases: see `main_blocks`.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import or_zero
from shelfrank.llm.main_blocks import main_text
from shelfrank.llm.page_groups import PageGroup, TokenRuns, pack_pages
from shelfrank.llm.support.batches import add_text_columns, map_cogroups, map_groups
from shelfrank.llm.support.parcels import SHUFFLE_BLOCK_DDL, unpack_numbers
from shelfrank.llm.support.tables import (
    block_count,
    assign_block,
    estimate_partition_count,
    shuffle_partitions,
    materialize_for_join,
)
from shelfrank.llm.support.totals import KeyTotals
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize

_PAGE_OVERHEAD_BYTES = 512
_SLICES_PER_GROUP = 4
_GROUPS_PER_BUCKET = 32
_FAN_OUT = 1024
_RESULT_DDL = "page_id bigint, url string, text string, n_blocks int, n_repeated int"


def extract_main_text(
    pages: DataFrame, min_repeat: int = 8, group_bytes: int = 2 << 20
) -> DataFrame:
    """Extract the main text from rows with `page_id`, `url` and `html`.

    Returns `page_id`, `url`, `text` (one line per block), `n_blocks` (visible blocks on the page)
    and `n_repeated` (blocks identified as boilerplate by repetition). A repeat is a run of whole
    sentences and entries, at least `min_repeat` tokens long (words and block starts), that occurs
    on two or more pages of a host of any size. Each task holds about `group_bytes` of HTML at a
    time; this setting doesn't affect the result.

    Null or empty HTML yields empty text, and long pages are never truncated. Pages whose URL has
    no host are classified by markup alone. If two sections tie on the amount of their own text,
    the first is chosen as the body. Each input row counts as a page and produces one output row,
    even with a null or duplicate ID. Empty input yields an empty result. Other columns are ignored.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    ).withColumn("host", _host_hash("url"))

    group_bytes = max(group_bytes, _PAGE_OVERHEAD_BYTES)
    total_bytes = F.sum(or_zero(F.octet_length("html")) + _PAGE_OVERHEAD_BYTES).alias(
        "size"
    )
    host_sizes = materialize(pages.groupBy("host").agg(total_bytes))
    num_groups = estimate_partition_count(host_sizes, F.col("size"), group_bytes)
    num_slices = block_count(F.col("size") * _SLICES_PER_GROUP, group_bytes).alias(
        "slices"
    )
    large_hosts = materialize_for_join(
        host_sizes.select("host", num_slices).filter("slices > 1")
    )

    hashed = pages.withColumn("identity", F.xxhash64("page_id", "url", "html"))
    parsed = add_text_columns(
        hashed, lambda html: [pack_pages(html)], "blocks binary", "html"
    )
    # The counting and extraction stages below reuse the same shuffle of these rows.
    grouped = (
        lookup_join(parsed, large_hosts, ["host"])
        .withColumn("host", F.coalesce("host", "identity"))
        .withColumn("slice", F.xxhash64("host", assign_block("identity", "slices")))
        .withColumn("route", assign_block("slice", F.lit(num_groups)).cast("long"))
        .select("route", "host", "page_id", "url", "blocks")
    )
    num_buckets = max(num_groups // _GROUPS_PER_BUCKET, shuffle_partitions(pages))
    totals = KeyTotals(num_groups, num_buckets, _FAN_OUT)
    run_counts = map_groups(
        grouped,
        ["route"],
        partial(_emit_run_counts, totals, min_repeat),
        SHUFFLE_BLOCK_DDL,
    )
    extract_texts = partial(_extract_group_texts, min_repeat)
    return map_cogroups(
        grouped, totals.answers(run_counts), ["route"], extract_texts, _RESULT_DDL
    )


def _host_hash(url_col: str) -> Column:
    """Hash the URL's host, ignoring a leading `www.`. Return null if the URL has no host."""
    host = F.regexp_extract(
        url_col, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1
    )
    return F.when(
        host != "", F.xxhash64(F.regexp_replace(F.lower(host), r"^www\.", ""))
    )


def _unpack_page_group(rows: pa.Table) -> PageGroup:
    return PageGroup.unpack(rows["blocks"].to_pylist(), rows["host"].to_numpy())


def _emit_run_counts(totals: KeyTotals, min_repeat: int, rows: pa.Table) -> list:
    runs = TokenRuns(_unpack_page_group(rows), min_repeat)
    return totals.report(rows["route"][0].as_py(), runs.keys, runs.pages)


def _extract_group_texts(min_repeat: int, rows: pa.Table, answer: pa.Table) -> list:
    group = _unpack_page_group(rows)
    runs = TokenRuns(group, min_repeat)
    page_counts = (
        unpack_numbers(answer["totals"][0].as_py())[0] if len(runs.keys) else runs.pages
    )
    texts = map(main_text, group.by_page(*runs.block_measures(page_counts)))
    return [rows["page_id"], rows["url"], *zip(*texts)]
