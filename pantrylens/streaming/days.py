"""Stage a stream by day, so jobs can process days in order even if files arrive out of order."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pantrylens.sources.store import MAX_PARTS, Batch, Part, VersionedFolder
from pantrylens.streaming.runner import TriggerConfig, start_stream

FILED_UNDER = "filed_under"


def parts_after(parts: Sequence[Part], rows: int) -> Sequence[Part] | None:
    """Return a day's parts after row offset `rows`, or None if it is not on a part boundary."""
    offsets = [0, *accumulate(part.rows for part in parts)]
    return parts[offsets.index(rows) :] if rows in offsets else None


class DailyRows(VersionedFolder):
    """Staged rows. Each batch is partitioned by `day`, so days can be read independently."""

    kind = "days"

    def add(self, rows: DataFrame, batch: Batch) -> None:
        """Stage a micro-batch, skipping it if it has already been committed."""
        base = self.version()
        folder = self.new_part_folder()
        if base.includes(batch):
            return
        rebalanced = rows.withColumn(FILED_UNDER, F.col("day")).hint(
            "rebalance", FILED_UNDER
        )
        rebalanced.write.partitionBy(FILED_UNDER).parquet(self.folder.child(folder))
        row_counts = sorted(rows.groupBy("day").count().collect())
        parts = [
            Part(f"{folder}/{FILED_UNDER}={day}", n_rows) for day, n_rows in row_counts
        ]
        self.commit(base, [*base.parts, *parts], rows.schema, batch)

    def days(self) -> dict[date, list[Part]]:
        """Return the parts grouped by day, with days in date order and parts in arrival order."""
        parts_by_day = defaultdict(list)
        for part in self.version().parts:
            parts_by_day[date.fromisoformat(part.folder.rpartition("=")[2])].append(
                part
            )
        return dict(sorted(parts_by_day.items()))

    def read(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts into a DataFrame."""
        reader = self.spark.read.schema(
            StructType.fromJson(self.written_version().schema)
        )
        return reader.parquet(*(self.folder.child(part.folder) for part in parts))

    def tidy(self) -> None:
        """Compact the newer half of a day's parts when it has more than `MAX_PARTS`."""
        for day, parts in self.days().items():
            if len(parts) > MAX_PARTS:
                base, to_compact = self.version(), parts[len(parts) // 2 :]
                folder = f"{self.new_part_folder()}/{FILED_UNDER}={day}"
                df = self.read(to_compact)
                df.write.parquet(self.folder.child(folder))
                unchanged_parts = [
                    part for part in base.parts if part not in to_compact
                ]
                n_rows = sum(part.rows for part in to_compact)
                self.commit(base, [*unchanged_parts, Part(folder, n_rows)], df.schema)


def start_daily_stream(
    stream: DataFrame,
    stage_batch: Callable[[DataFrame, Batch], object],
    process_days: Callable[[], object],
    checkpoint: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Stage the entire backlog in micro-batches, then call `process_days`.

    This makes the result independent of file order and batch size. If a trigger interval is set,
    the stream then continues and calls `process_days` after each new batch.
    """
    backlog_query = start_stream(
        stream, stage_batch, checkpoint, replace(pace, interval=None)
    )
    backlog_query.awaitTermination()
    process_days()
    if pace.interval is None:
        return backlog_query

    def stage_and_process(rows: DataFrame, batch: Batch) -> None:
        stage_batch(rows, batch)
        process_days()

    return start_stream(stream, stage_and_process, checkpoint, pace)
