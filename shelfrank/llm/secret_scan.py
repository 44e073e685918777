"""Detect credentials and classify them as examples or likely live based on ownership.

A tutorial key appears under many owners, while a leaked key appears under a single owner no
matter how often it was copied. Each candidate is therefore hashed, and distinct repositories and
owners are counted per hash across the corpus. Only hashes are stored or shuffled, never plaintext
secrets. The implementation uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.support.tables import materialize_for_join
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Capture group `group` holds the secret and must end where the match ends.

    Matches of a `base` rule are always reported. Other matches are reported unless they are
    classified as `example` or `filler`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


# Credential patterns. Rule order breaks ties between spans with the same start offset.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", base=True),
    SecretRule("hex", r"[0-9a-f]{16,}", base=True),
    SecretRule(
        "prefixed",
        r"(?<![\w-])(?:gh[opsur]_|glpat-|xox[abpr]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    # A long token containing digits, lowercase letters and uppercase letters.
    SecretRule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
    ),
)

_SPANS_DDL = (
    "array<struct<kind: string, start: bigint, end: bigint, base: boolean, "
    "n_repositories: bigint, n_owners: bigint, verdict: string, match_start: bigint>>"
)
# Placeholders like `xxxxxxxxxxxx` or `1212121212121212` have fewer distinct characters than this.
_MIN_DISTINCT_CHARS = 6
# Spark locates a code point by scanning from the start of the string, so texts are chunked.
_CHUNK_LENGTH = 256


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add `secrets` to rows with `doc_id`, `text` and the given `repository` and `owner` columns.

    `secrets` is an array of spans sorted by start offset. Each span has `kind`, `start` and `end`
    in code points (end exclusive), `base`, the corpus-wide `n_repositories` and `n_owners` counts
    for that secret, and a `verdict`:

    - `example`: meets both `min_example_owners` and `min_example_repositories`;
    - `filler`: has too few distinct characters to be a credential;
    - `live`: appears under a single owner;
    - `shared`: anything else.

    `start` is the offset of the secret itself. `match_start` is the offset of the full regex
    match, which for an assignment begins at the variable name.

    Null or empty texts have no spans, and texts are never truncated. Null counts as one owner,
    and as one repository per owner. All rows are preserved: rows with a null or duplicate id get
    the spans of their own text, and duplicates don't inflate the counts. Empty input gives an
    empty result. An existing `secrets` column is replaced.
    """
    candidates_df = materialize(_candidates(docs, repository, owner))
    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("varied"), "filler")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified_df = lookup_join(
        _with_span_offsets(candidates_df),
        _count_repositories_and_owners(candidates_df),
        ["secret"],
    ).withColumns(
        {"kind": _rule_field("kind"), "base": _rule_field("base"), "verdict": verdict}
    )
    span = F.struct(
        "kind",
        "start",
        "end",
        "base",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule", span.alias("span")))
    )
    spans_df = materialize_for_join(
        classified_df.filter("base OR verdict IN ('live', 'shared')")
        .groupBy("document")
        .agg(sorted_spans["span"].alias("secrets")),
        row_bytes=64 + 96 * F.size("secrets"),
    )
    keyed_df = docs.drop("secrets").select(
        F.struct("*").alias("row"), _document_key().alias("document")
    )
    return keyed_df.join(spans_df, "document", "left").select(
        "row.*", F.coalesce("secrets", F.array().cast(_SPANS_DDL)).alias("secrets")
    )


def redact_secrets(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the spans found by `scan_secrets` with `mask`, merging overlapping spans.

    Texts without spans, including nulls, are unchanged. Cost scales with text length plus span
    count rather than their product, which matters for long lists of keys or checksums.
    """
    # With starts and ends sorted separately, the text to keep is between an end and the next start.
    spans = F.col("secrets")
    gap_starts = F.array_prepend(F.sort_array(spans["end"]).cast("array<int>"), 0)
    gap_ends = F.array_append(spans["start"].cast("array<int>"), F.length("text"))

    def join_gaps(chunks: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / _CHUNK_LENGTH).cast("int") for offset in (start, end)
            )
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.when(
                start <= end,
                F.substring(chunk_text, start % _CHUNK_LENGTH + 1, end - start),
            )

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), mask)

    # Pass the chunks as a lambda argument so they are computed once rather than once per gap.
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0)
    redacted = F.transform(F.array(chunks), join_gaps)[0]
    return scanned_df.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    )


def _document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _rule_field(field: str) -> Column:
    return F.lit([getattr(rule, field) for rule in SECRET_RULES])[F.col("rule")]


def _candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return one row per match. Too-short matches get a null `secret` but still affect offsets."""
    matches_df = docs.select(
        _document_key().alias("document"),
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        F.inline(
            F.concat(
                *(
                    _matches(rule_index, rule)
                    for rule_index, rule in enumerate(SECRET_RULES)
                )
            )
        ),
    )
    length = F.length("value")
    return matches_df.withColumns(
        {
            "length": length,
            "secret": F.when(
                length >= _rule_field("min_length"), F.unhex(F.sha2("value", 256))
            ),
            "varied": F.size(F.array_distinct(F.split("value", "")))
            >= _MIN_DISTINCT_CHARS,
        }
    ).drop("value")


def _matches(rule_index: int, rule: SecretRule) -> Column:
    """Extract a rule's matches. `advance` is a match's end offset relative to the previous end."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, index: F.struct(
            F.lit(rule_index).alias("rule"),
            index.alias("index"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("match_length"),
            part["value"].alias("value"),
        ),
    )
    return F.when(F.regexp_like("text", pattern), matches).otherwise(F.array())


def _with_span_offsets(candidates_df: DataFrame) -> DataFrame:
    """Add `start`, `end` and `match_start` offsets using a running sum per document and rule."""
    running_window = (
        Window.partitionBy("document", "rule")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates_df.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter(F.col("secret").isNotNull())
    )


def _count_repositories_and_owners(candidates_df: DataFrame) -> DataFrame:
    """Count repositories and owners per secret, in stages to avoid skew from common secrets."""
    occurrences_df = candidates_df.filter(F.col("secret").isNotNull()).select(
        "secret", "owner", "repository"
    )
    per_owner_df = occurrences_df.distinct().groupBy("secret", "owner").count()
    return per_owner_df.groupBy("secret").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
