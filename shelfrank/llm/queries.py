"""Queries that run each corpus operator on a full table at `<data_dir>/<table name>.parquet`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import bpe
from shelfrank.llm.collocations import (
    count_phrases,
    score_collocations,
    select_top_collocations,
)
from shelfrank.llm.decontamination import find_leaks
from shelfrank.llm.embedding_duplicates import find_embedding_duplicates
from shelfrank.llm.filter_audit import (
    audit_filters,
    text_digest,
    text_rejection_conditions,
    with_duplicate_flag,
)
from shelfrank.llm.html_text import extract_main_text
from shelfrank.llm.language_model import fit_corpus_model, score_corpus
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.near_duplicates import cluster_near_duplicates
from shelfrank.llm.quality import fit_quality, score_quality
from shelfrank.llm.secret_scan import SECRET_RULES, scan_secrets
from shelfrank.llm.sharding import assign_shards, with_size
from shelfrank.llm.toxicity import fit_toxicity, score_toxicity
from shelfrank.session import ARROW_DEFAULTS, apply_defaults
from shelfrank.storage.scratch import materialize

NUM_SHARDS = 40
QUALITY_CUTOFF = 0.3
PHRASES_PER_LANGUAGE = 2000
FILTER_LETTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbols",
    "E": "copy",
}
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and default to small Arrow batches unless the session sets a size."""
    apply_defaults(spark, ARROW_DEFAULTS)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from `tokenizer_dir`, falling back to the TOKENIZER_DIR env var."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {RANKS_FILE}.")
    return bpe.Vocabulary.read(os.path.join(vocab_dir, RANKS_FILE))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels"), "toxic", refine=True
    )
    return score_toxicity(docs, model).drop("text")


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 20% of ids from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out), "quality"
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest, with checksums, assigning documents to shards of nearly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sizes_df = with_size(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", checksum
    )
    return assign_shards(sizes_df, NUM_SHARDS).select(
        *sizes_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, using `doc_id` as the repository and `source` as the owner.

    Spans cover the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = F.lit([rule.kind for rule in SECRET_RULES])

    def filter_spans(field: str, value: object) -> Column:
        return F.filter("secrets", lambda span: span[field] == value)

    def to_sortable_entry(span: Column) -> Column:
        span_label = F.concat_ws(
            ":", span["kind"], span["match_start"], span["end"]
        ).alias("name")
        return F.struct(
            span["match_start"], F.array_position(kinds, span["kind"]), span_label
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["name"], ","
        )

    def count_spans_by(field: str, values: list[str]) -> list[Column]:
        return [
            F.size(filter_spans(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    return scan_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *count_spans_by("kind", [rule.kind for rule in SECRET_RULES if rule.base]),
        F.sha2(format_spans(filter_spans("base", True)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        *count_spans_by("verdict", ["live", "example"]),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license found in a document, or one row of nulls if it has none."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.inline_outer("licenses"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    char_count = F.length("text").cast("long").alias("n_chars")
    return texts_df.select(
        "page_id", "url", "text", char_count, "n_blocks", "n_repeated"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and minimum edit distance."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_min("leaks.distance").alias("min_distance"),
        F.to_json("leaks").alias("leaks"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode_and_decode(docs, read_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and component at cosine similarity 0.95, plus audited recall."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents and lost labels per source, ordering of the five filters and step."""
    rejection_cols = (
        condition.alias(name) for name, condition in text_rejection_conditions().items()
    )
    docs = read_table(spark, data_dir, "documents")
    flagged_df = materialize(
        docs.select("doc_id", "source", text_digest().alias("digest"), *rejection_cols)
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    audit_df = audit_filters(
        with_duplicate_flag(flagged_df).join(labels, "doc_id", "left"),
        failures={letter: F.col(name) for letter, name in FILTER_LETTERS.items()},
        part=F.coalesce("source", F.lit("")),
        labels={name: F.col(name) for name in ("good", "toxic")},
    )
    return audit_df.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times."""
    scored_df = score_collocations(
        count_phrases(read_table(spark, data_dir, "documents"))
    )
    return select_top_collocations(scored_df, PHRASES_PER_LANGUAGE).selectExpr(
        *(
            "lang",
            "rank",
            "phrase",
            "count AS a",
            "left_count AS l",
            "right_count AS r",
        ),
        *("total_words AS n", "score", "left_extended", "right_extended"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding out 10% of ids from training."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    model = fit_corpus_model(read_table(spark, data_dir, "documents"), is_training)
    return score_corpus(model).selectExpr(
        *("doc_id", "NOT trained AS held_out", "n_tokens", "n_known"),
        *(
            f"{model.train_tokens}L AS train_tokens",
            "base_score",
            "score",
            "perplexity",
        ),
    )
