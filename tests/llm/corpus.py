"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.literal import literal_table

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = "ba ke li mo nu pra sé tü vor wen xi zo dal fen gru hop".split()

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row id tie bytes part end number first size shard slot label grade severity toxic quality "
    "secrets document owner leaks contaminated licenses token_ids decoded digest weight bands "
    "class_id kept cell node target host group groups blocks identity cluster copies n_links "
    "copy survivors step filter removed phrase count words cut rank score route role order trained"
).split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def make_text(seed: int, num_words: int = 60) -> str:
    return " ".join(words(random.Random(seed), num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a two-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        (doc_id, text, None, *(source or [None]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return literal_table(spark, records, DOCUMENTS_DDL).repartition(2)


def edge_case_rows(suffix: str = "") -> list[tuple]:
    """Return null, empty, wordless and duplicate rows, plus a very long text ending in `suffix`."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " ?! \n\x00"),
        (-4, make_text(4)),
        (-4, make_text(4)),
        (None, make_text(5)),
        (-6, f"{make_text(6, 50_000)} \U0001f45f {suffix}"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_COLUMNS, "dotted.name"]}
    )


def write_table(folder, name: str, df: DataFrame) -> str:
    """Write `df` as Parquet in the layout that the jobs expect, and return the folder."""
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
