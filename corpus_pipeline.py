"""Five-stage pipeline from raw documents to training tokens. Each stage reads the previous output.

Every stage takes a SparkSession, the documents and the table directory. All stages except the last
preserve their input columns, including extra columns of any name. Null text is treated as empty
but stays null, text is never truncated, and empty input produces empty output. Only `near_dedup`
removes duplicate rows; the other stages process each duplicate independently, with the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import bpe
from shelfrank.llm.decontamination import find_leaks
from shelfrank.llm.near_duplicates import drop_near_duplicates
from shelfrank.llm.queries import read_table, read_vocabulary
from shelfrank.llm.secret_scan import redact_secrets, scan_secrets
from shelfrank.llm.toxicity import fit_toxicity, score_toxicity
from shelfrank.storage.scratch import materialize, release, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on `labels`. Without labels, keep all."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels"), "toxic", refine=True
    )
    return (
        score_toxicity(_pack_other_columns(docs), model)
        .filter("NOT toxic")
        .transform(_make_schema_restorer(docs))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest-id row per group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item, verbatim or lightly edited."""
    flagged = find_leaks(
        _pack_other_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").transform(_make_schema_restorer(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied examples, and update `n_chars`. No rows are dropped."""
    scanned = scan_secrets(
        _pack_other_columns(docs, "doc_id", "source"), "doc_id", "source"
    )
    scanned = scanned.withColumn(
        "secrets", F.expr("filter(secrets, s -> s.verdict != 'example')")
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    masked = redact_secrets(scanned).withColumn(
        "row", F.col("row").withField("n_chars", n_chars)
    )
    return masked.transform(_make_schema_restorer(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and a `lossless` round-trip flag."""
    return bpe.encode_and_decode(
        docs.select("doc_id", "text"), read_vocabulary()
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "lossless"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared directory.

    Once an output is written, the previous output and the stage's scratch tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(keep_last=True):
            stage_input, docs = docs, materialize(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs


def _pack_other_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Pack all columns except `text` into a `row` struct so that operators can't overwrite them."""
    return docs.select("text", *columns, F.struct("*").dropFields("text").alias("row"))


def _make_schema_restorer(docs: DataFrame):
    return lambda packed: packed.select("text", "row.*").to(docs.schema.toNullable())
