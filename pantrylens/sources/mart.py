"""The data mart: an immutable snapshot of cleaned products, published as slices of JSON arrays."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantrylens.catalogue import KEY, SLICE_COUNT
from pantrylens.operators.slicing import SLICE_INDEX, paginate_slices
from pantrylens.sources.files import Folder
from pantrylens.sources.store import Part, VersionedFolder
from pantrylens.sources.tables import create_local_dataframe

# Every record repeats all field names and most amounts are 0, so plain JSON is many times the size
# of the collection. Gzip is not splittable, but each file holds only one task's part of a slice.
COMPRESSION = "gzip"


@dataclass(frozen=True)
class Snapshot:
    """A published version of the mart."""

    spark: SparkSession
    location: str
    record: StructType
    rows: int

    @property
    def name(self) -> str:
        """The unique name of this snapshot."""
        return posixpath.basename(self.location)

    def slices(self) -> list[int]:
        """Return the sorted indexes of the non-empty slices."""
        partition_dirs = Folder(self.spark, self.location).subfolders("")
        return sorted(
            int(name.removeprefix(f"{SLICE_INDEX}=")) for name in partition_dirs
        )

    def payloads(self) -> DataFrame:
        """Return the published JSON arrays as rows (body, slice_index)."""
        if self.rows == 0:
            return create_local_dataframe(
                self.spark, [], f"body string, {SLICE_INDEX} int"
            )
        return self.spark.read.text(self.location).toDF("body", SLICE_INDEX)

    def fetch(self, slice_indexes: Sequence[int]) -> DataFrame:
        """Read records from only the given slices' partitions. Unknown indexes are ignored."""
        existing_indexes = sorted(set(slice_indexes) & set(self.slices()))
        paths = [
            posixpath.join(self.location, f"{SLICE_INDEX}={index}")
            for index in existing_indexes
        ]
        return read_json_records(self.spark, paths, self.record)


class Mart(VersionedFolder):
    """A mart partitioned by slice into gzip files, with one JSON array of records per line.

    A slice of a large catalogue is far too big for one array, so it is paginated into small ones.
    """

    def publish(
        self,
        products_df: DataFrame,
        max_rows: int,
        num_slices: int = SLICE_COUNT,
        key: str = KEY,
    ) -> int:
        """Replace the snapshot with `products_df`, which must have at most `max_rows` rows.

        Returns the number of records published.
        """
        base = self.version()
        part_dir = self.new_part_folder()
        observation = Observation()
        (
            paginate_slices(products_df, max_rows, num_slices, key)
            .observe(observation, F.sum(F.size("records")).alias("rows"))
            .sortWithinPartitions(SLICE_INDEX)
            .select(SLICE_INDEX, F.to_json("records").alias("body"))
            .write.partitionBy(SLICE_INDEX)
            .text(self.folder.child(part_dir), compression=COMPRESSION)
        )
        row_count = observation.get["rows"] or 0
        self.commit(base, [Part(part_dir, row_count)], products_df.schema)
        return row_count

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Publishing a newer one does not affect it."""
        version = self.written_version()
        (part,) = version.parts
        record_schema = StructType.fromJson(version.schema)
        return Snapshot(
            self.spark, self.folder.child(part.folder), record_schema, part.rows
        )


def read_json_records(
    spark: SparkSession,
    location: str | list[str],
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read JSON arrays as one row per object. If omitted, the schema is inferred from all records.

    Expects one array per line, or one per file with `multiline`. Malformed arrays raise an error.
    """
    return spark.read.json(
        location, schema=schema, multiLine=multiline, mode="FAILFAST"
    )
