"""Labelled impressions partitioned by day, so that each day can be read or rebuilt independently."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.features.attribution import (
    filter_events_for_searches,
    build_labelled_impressions,
)
from shelfrank.functions.periods import UNDATED, format_day
from shelfrank.sources.literal import literal_table
from shelfrank.storage.files import exists, list_folder_names
from shelfrank.storage.scratch import materialize

_ROW_DDL = "query_id bigint, position int, item_id bigint, relevance int"


@dataclass(frozen=True)
class DailyImpressionStore:
    """The table `impressions` in `folder`, partitioned by `event_day`: yyyy-MM-dd or 'undated'."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder}/impressions"

    def build(
        self,
        searches: DataFrame,
        clicks: DataFrame,
        views: DataFrame,
        purchases: DataFrame,
    ) -> None:
        """Overwrite all partitions. An interrupted run leaves the existing ones unchanged."""
        self._replace(
            self.days(), _build_daily_impressions(searches, clicks, views, purchases)
        )

    def rebuild(
        self,
        days: Sequence[str],
        searches: DataFrame,
        clicks: DataFrame,
        views: DataFrame,
        purchases: DataFrame,
    ) -> None:
        """Overwrite only the partitions for `days`, for example to backfill late-arriving rows."""
        event_date = F.col("event_date")
        day_filter = event_date.isin(
            [date.fromisoformat(day) for day in days if day != UNDATED]
        )
        if UNDATED in days:
            day_filter |= event_date.isNull()
        day_searches = materialize(searches.filter(day_filter))
        self._replace(
            days,
            _build_daily_impressions(
                day_searches,
                *filter_events_for_searches(day_searches, clicks, views, purchases),
            ),
        )

    def days(self) -> list[str]:
        """Return the stored `event_day` partition values in order, with 'undated' last."""
        partition_dirs = list_folder_names(self.spark, f"{self.path}/event_day=*")
        return [name.removeprefix("event_day=") for name in partition_dirs]

    def read(self) -> DataFrame:
        """Read the whole table. Filtering on `event_day` enables partition pruning."""
        return self.spark.read.schema(f"{_ROW_DDL}, event_day string").parquet(
            self.path
        )

    def summary(self) -> DataFrame:
        """Count searches, impressions and relevance labels per day."""
        return (
            self.read()
            .groupBy("event_day")
            .agg(
                F.expr("count_if(position = 0) AS searches"),
                F.expr("count(*) AS impressions"),
                F.expr("count_if(relevance = 1) AS relevance_1"),
                F.expr("count_if(relevance = 2) AS relevance_2"),
            )
        )

    def _replace(self, days: Sequence[str], impressions: DataFrame) -> None:
        """Overwrite partitions. Spark stages them and commits only once all are fully written."""
        impressions = materialize(impressions)
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        writer = impressions.hint("rebalance", "event_day").write.partitionBy(
            "event_day"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

        # Dynamic overwrite only replaces partitions that have rows, so clear any that are now empty.
        written_days = {
            row.event_day
            for row in impressions.select("event_day").distinct().collect()
        }
        for day in set(days) - written_days:
            partition_path = f"{self.path}/event_day={day}"
            if exists(self.spark, partition_path):
                literal_table(self.spark, [], _ROW_DDL).write.parquet(
                    partition_path, mode="overwrite"
                )


def _build_daily_impressions(
    searches: DataFrame, clicks: DataFrame, views: DataFrame, purchases: DataFrame
) -> DataFrame:
    return build_labelled_impressions(searches, clicks, views, purchases).select(
        "query_id", "position", "item_id", "relevance", format_day().alias("event_day")
    )
