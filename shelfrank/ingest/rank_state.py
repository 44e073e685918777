"""Item rank statistics, updated incrementally per batch without reprocessing earlier searches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.features.impressions import (
    explode_results,
    filter_keyword_searches,
    exclude_test_split,
)
from shelfrank.features.items import RANK_STATISTICS, compute_rank_statistics
from shelfrank.functions.periods import UNDATED, format_month
from shelfrank.operators.joins import union_all
from shelfrank.storage.files import read_text_file, write_text_file
from shelfrank.storage.versioned import AppendTable

_HISTOGRAM_DDL = (
    "item_id bigint, rank_score double, impressions bigint, changed boolean"
)
_HISTORY_DDL = "batch string, item_id bigint, impressions bigint, " + ", ".join(
    f"{statistic} double" for statistic in RANK_STATISTICS
)


class ItemRankState:
    """Per-item histograms of rank scores, which merge losslessly and give an exact median.

    Each batch writes the merged histogram as a new version, then the statistics for its items.
    A batch is committed once the `applied` file lists it with a fingerprint of its searches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._list_path = f"{folder}/applied"
        self._histograms = AppendTable(spark, f"{folder}/histograms", _HISTOGRAM_DDL)
        self._history = AppendTable(spark, f"{folder}/history", _HISTORY_DDL)

    def applied_batches(self) -> list[str]:
        return [entry.split()[0] for entry in self._applied()]

    def history(self) -> DataFrame:
        """Return cumulative statistics through each batch for the items shown in that batch."""
        return self._history.read(range(len(self._applied())))

    def apply_months(self, searches: DataFrame) -> None:
        """Update the state from the full log: undated searches first, then one batch per month.

        Unchanged batches are skipped up to the first that is new, modified or removed, for example
        by late-arriving rows. From there, all batches are reapplied on top of the previous version.
        """
        searches = exclude_test_split(filter_keyword_searches(searches))
        checksum = F.bit_xor(F.xxhash64("query_id", "result_items"))
        fingerprints = (
            searches.groupBy(format_month()).agg(F.count("*"), checksum).collect()
        )
        batches = sorted(
            fingerprints, key=lambda batch: (batch[0] != UNDATED, batch[0])
        )
        entries = [" ".join(map(str, batch)) for batch in batches]
        applied = self._applied()

        num_unchanged = max(
            n for n in range(len(applied) + 1) if applied[:n] == entries[:n]
        )
        if num_unchanged < len(applied):
            self._record(entries[:num_unchanged])
        for version in range(num_unchanged, len(batches)):
            month = batches[version][0]
            self._merge(version, month, searches.filter(_in_month(month)))
            self._record(entries[: version + 1])

    def _merge(self, version: int, batch: str, searches: DataFrame) -> None:
        previous_histogram = self._histograms.read(
            [version - 1] if version else []
        ).drop("changed")
        new_impressions = explode_results(searches).selectExpr(
            "item_id", "rank_score", "1L AS impressions", "true AS changed"
        )
        self._histograms.write(
            version,
            union_all([previous_histogram, new_impressions])
            .groupBy("item_id", "rank_score")
            .agg(
                F.sum("impressions").alias("impressions"),
                F.bool_or("changed").alias("changed"),
            ),
        )

        merged = self._histograms.read([version])
        changed_items = merged.filter("changed").select("item_id").distinct()
        statistics = compute_rank_statistics(
            merged.join(changed_items, "item_id", "left_semi")
        )
        self._history.write(version, statistics.withColumn("batch", F.lit(batch)))

    def _applied(self) -> list[str]:
        """Read complete commit log lines only, so an interrupted write just causes reprocessing."""
        return (read_text_file(self._spark, self._list_path) or "").split("\n")[:-1]

    def _record(self, entries: list[str]) -> None:
        write_text_file(
            self._spark, self._list_path, "".join(f"{entry}\n" for entry in entries)
        )


def _in_month(month: str) -> Column:
    event_date = F.col("event_date")
    if month == UNDATED:
        return event_date.isNull()
    month_start = F.lit(f"{month}-01").cast("date")
    return event_date.between(month_start, F.last_day(month_start))
