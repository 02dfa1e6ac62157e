"""Versioned Parquet tables with atomic commits and idempotent micro-batch writes.

Rows are written to a new directory under `data/`. A small numbered commit file under `_commits/`
then lists the directories that make up the table. Readers use the latest commit, so a job that
stops at any point leaves either the old version or the new one. A table has one writer at a time.

Nothing is ever deleted, so active readers keep a consistent snapshot. `unused_folders` lists what
a retention job may remove.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantrylens.functions.sql import select_columns
from pantrylens.operators.merging import try_broadcast_keys
from pantrylens.sources.files import Folder
from pantrylens.sources.tables import write_and_count

COMMITS = "_commits"
DATA = "data"

# Column added to the input of a merge function. Rows committed later have higher values.
COMMIT_ORDER = "_commit_order"

# Above this many parts, the newest are compacted to keep reads cheap.
MAX_PARTS = 16

# Up to this fraction of changed rows, a second scan is worthwhile to avoid a full shuffle.
SMALL_CHANGE = 0.1

Merge = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """Identifies a micro-batch of a stream, so that replays can be detected."""

    stream: str
    number: int


class Part(NamedTuple):
    """A data directory and its row count."""

    folder: str
    rows: int


@dataclass(frozen=True)
class Version:
    """The metadata of one commit. Version 0 means the table has never been written."""

    number: int = 0
    parts: Sequence[Part] = ()
    schema: dict = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    is_keyed: bool = False
    kind: str = "table"

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return (
            batch is not None
            and self.last_batches.get(batch.stream, -1) >= batch.number
        )


class VersionedFolder:
    """Manages the commit log of a location, independent of the data format."""

    is_keyed = False
    kind = "table"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)

    def version(self) -> Version:
        """Return the latest version, or version 0 if there are no commits."""
        commit_file = self.folder.last_entry(COMMITS)
        if commit_file is None:
            return Version()
        metadata = self.folder.read_json(f"{COMMITS}/{commit_file}")
        return Version(
            **metadata | {"parts": [Part(*part) for part in metadata["parts"]]}
        )

    def written_version(self) -> Version:
        """Return the latest version, raising `FileNotFoundError` if there are no commits."""
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(
                f"nothing has been committed at {self.folder.location}"
            )
        return version

    def exists(self) -> bool:
        """Return whether at least one commit exists."""
        return self.folder.last_entry(COMMITS) is not None

    def new_part_folder(self) -> str:
        """Return a unique path for the next part, relative to the location."""
        return f"{DATA}/{uuid.uuid4().hex}"

    def commit(
        self,
        base: Version,
        parts: Sequence[Part],
        schema: StructType,
        batch: Batch | None = None,
    ) -> Version:
        """Commit `parts` as a new version. Fails if another writer has committed since `base`."""
        last_batches = base.last_batches | (
            {batch.stream: batch.number} if batch else {}
        )
        metadata = parts, schema.jsonValue(), last_batches, self.is_keyed, self.kind
        version = Version(base.number + 1, *metadata)
        self.folder.write_json(f"{COMMITS}/{version.number:012d}.json", asdict(version))
        return version

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories left by earlier versions and uncommitted writes."""
        referenced_dirs = {part.folder for part in self.version().parts}
        data_dirs = (f"{DATA}/{name}" for name in self.folder.subfolders(DATA))
        return [
            self.folder.child(name) for name in data_dirs if name not in referenced_dirs
        ]


class StoredTable(VersionedFolder):
    """A versioned Parquet table.

    With `merge`, the table is keyed: `merge` reduces any set of rows to one per key, and must give
    the same result when applied incrementally. Without it, rows are not deduplicated. If the key
    is a single column, passing `key` lets small updates be merged without shuffling the other rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        merge: Merge | None = None,
        key: str | None = None,
    ) -> None:
        super().__init__(spark, location)
        self._merge = merge
        self._key = key
        self.is_keyed = merge is not None

    def declare(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(Version(), [], schema)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest. Later commits do not affect the result."""
        version = version or self.written_version()
        part_dfs = self._scan(version, version.parts)
        if not part_dfs:
            return self.spark.createDataFrame([], StructType.fromJson(version.schema))
        base_df, *delta_dfs = part_dfs
        if not delta_dfs:
            return base_df
        delta_row_count = sum(part.rows for part in version.parts[1:])
        if self._key and delta_row_count <= SMALL_CHANGE * version.parts[0].rows:
            keys_df = try_broadcast_keys(
                reduce(DataFrame.unionByName, delta_dfs), self._key
            )
            if keys_df is not None:
                merged_df = self._combine(
                    [base_df.join(keys_df, self._key, "left_semi"), *delta_dfs]
                )
                return base_df.join(keys_df, self._key, "left_anti").unionByName(
                    merged_df
                )
        return self._combine(part_dfs)

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, base: Version | None = None
    ) -> int:
        """Overwrite the table with `rows`, which must have unique keys. Returns the number written.

        If `rows` was derived from this table, pass the version that was read as `base`. The write
        then fails if that version is no longer the latest.
        """
        base = base or self.version()
        return (
            0
            if base.includes(batch)
            else self._write(base, [], rows, batch).parts[-1].rows
        )

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """Upsert `rows` by rewriting the table, which suits small, frequently read tables."""
        base = self.version()
        if base.includes(batch):
            return 0
        merged_df = self._combine([*self._scan(base, base.parts), rows])
        return self._write(base, [], merged_df, batch).parts[-1].rows

    def append(
        self, rows: DataFrame, batch: Batch | None = None, base: Version | None = None
    ) -> int:
        """Append `rows` without reading the table (merge-on-read).

        Columns missing from either the existing or the new rows are filled with nulls.
        """
        base = base or self.version()
        if base.includes(batch):
            return 0
        rows = self._combine([rows])
        if base.parts:
            rows = _align_columns(rows, StructType.fromJson(base.schema))
        version = self._write(
            base, [part for part in base.parts if part.rows], rows, batch
        )
        if len(version.parts) > MAX_PARTS:
            self._compact(version)
        return version.parts[-1].rows

    def _compact(self, version: Version) -> None:
        """Compact the newest parts, stopping at one much larger than all later parts combined."""
        parts = version.parts
        start = len(parts) - 2
        while start > 0 and parts[start - 1].rows <= 2 * sum(
            part.rows for part in parts[start:]
        ):
            start -= 1
        self._write(
            version, parts[:start], self._combine(self._scan(version, parts[start:]))
        )

    def _scan(self, version: Version, parts: Sequence[Part]) -> list[DataFrame]:
        if not parts:
            return []
        if len(parts) > 1 and version.is_keyed and not self.is_keyed:
            raise ValueError(
                f"{self.folder.location} is keyed; open it with its merge function"
            )
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return [reader.parquet(self.folder.child(part.folder)) for part in parts]

    def _combine(self, tables: Sequence[DataFrame]) -> DataFrame:
        if self._merge is None:
            return reduce(DataFrame.unionByName, tables)
        ordered_dfs = [
            df.withColumn(COMMIT_ORDER, F.lit(order)) for order, df in enumerate(tables)
        ]
        return self._merge(reduce(DataFrame.unionByName, ordered_dfs)).drop(
            COMMIT_ORDER
        )

    def _write(
        self,
        base: Version,
        kept: Sequence[Part],
        rows: DataFrame,
        batch: Batch | None = None,
    ) -> Version:
        part_dir = self.new_part_folder()
        row_count = write_and_count(
            rows, lambda writer: writer.parquet(self.folder.child(part_dir))
        )
        return self.commit(base, [*kept, Part(part_dir, row_count)], rows.schema, batch)


def open_quarantine(
    spark: SparkSession, location: str, keys: Sequence[str]
) -> StoredTable:
    """Open a quarantine table for rejected records, deduplicated on `keys`."""
    return StoredTable(
        spark, location, merge=lambda rows: rows.dropDuplicates(list(keys))
    )


def _align_columns(rows: DataFrame, stored_schema: StructType) -> DataFrame:
    """Align `rows` with the stored schema, null-filling missing columns and placing new ones last."""
    old_types = {field.name: field.dataType.simpleString() for field in stored_schema}
    new_types = dict(rows.dtypes)
    if old_types == new_types:
        return rows
    if mismatched := [
        name
        for name in old_types
        if new_types.get(name, old_types[name]) != old_types[name]
    ]:
        raise ValueError(
            f"these columns are stored with other types: {', '.join(mismatched)}"
        )
    missing = {
        name: F.lit(None).cast(stored_schema[name].dataType)
        for name in old_types
        if name not in new_types
    }
    return select_columns(rows.withColumns(missing), old_types | new_types)
