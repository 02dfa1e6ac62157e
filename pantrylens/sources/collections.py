"""Document collections backed by files or by a database accessed through a Spark connector."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import KEY
from pantrylens.operators.merging import anti_join
from pantrylens.sources.delimited import read_feature_tsv
from pantrylens.sources.store import Batch, StoredTable
from pantrylens.sources.tables import write_and_count

MONGODB_SCHEMES = ("mongodb://", "mongodb+srv://")

# MongoDB connector options to upsert by _id, replacing the whole document on a match.
MONGODB_UPSERT = {
    "operationType": "replace",
    "upsertDocument": "true",
    "idFieldList": "_id",
}


@dataclass(frozen=True)
class ConnectorCollection:
    """A database collection. The connector for `source_format` must be installed in Spark."""

    spark: SparkSession
    source_format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    upsert_options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all documents, using the schema inferred by the connector."""
        return self.spark.read.load(format=self.source_format, **self.options)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the collection with `rows` and return the document count."""
        return self._write(rows, "overwrite", self.options)

    def upsert(self, rows: DataFrame) -> int:
        """Upsert `rows` by key and return the number of rows sent to the database."""
        return self._write(rows, "append", {**self.options, **self.upsert_options})

    def _write(self, rows: DataFrame, mode: str, options: Mapping[str, str]) -> int:
        return write_and_count(
            rows,
            lambda writer: writer.save(format=self.source_format, mode=mode, **options),
        )


class StoredCollection(StoredTable):
    """A file-backed collection. An appended document replaces any with the same `_id`."""

    kind = "collection"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.is_keyed = True

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """Upsert documents, which must have unique keys. Only these documents are written."""
        return self.append(rows, batch)

    def _combine(self, tables: Sequence[DataFrame]) -> DataFrame:
        key_dfs = [df.select(KEY) for df in tables]
        retained_dfs = [
            anti_join(df, reduce(DataFrame.union, key_dfs[index + 1 :]), KEY)
            for index, df in enumerate(tables[:-1])
        ]
        return reduce(DataFrame.unionByName, retained_dfs, tables[-1])


def is_database(location: str) -> bool:
    """Return whether `location` is a connection URI like `mongodb://host/database.collection`."""
    return location.startswith(MONGODB_SCHEMES)


def open_collection(
    spark: SparkSession, location: str
) -> StoredTable | ConnectorCollection:
    """Open the writable collection at a directory path or connection URI."""
    if is_database(location):
        return ConnectorCollection(
            spark, "mongodb", {"connection.uri": location}, MONGODB_UPSERT
        )
    table = StoredTable(spark, location)
    is_collection = table.version().kind == StoredCollection.kind
    return StoredCollection(spark, location) if is_collection else table


def named_collection(
    spark: SparkSession, connection: str, database: str, collection: str
) -> StoredCollection | ConnectorCollection:
    """Open a collection by name, on a MongoDB server or under a root directory."""
    if not is_database(connection):
        return StoredCollection(spark, posixpath.join(connection, database, collection))
    options = {
        "connection.uri": connection,
        "database": database,
        "collection": collection,
    }
    return ConnectorCollection(spark, "mongodb", options, MONGODB_UPSERT)


def read_collection(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored or database collection, falling back to plain JSON Lines or Parquet files."""
    collection = open_collection(spark, location)
    if isinstance(collection, ConnectorCollection) or collection.exists():
        return collection.read()
    if collection.folder.has_suffix(".json", ".jsonl"):
        return spark.read.json(location)
    return spark.read.parquet(location)


def read_training_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored table or Parquet files, falling back to TSV files."""
    table = StoredTable(spark, location)
    if table.exists() or table.folder.has_suffix(".parquet"):
        return read_collection(spark, location)
    return read_feature_tsv(spark, location)
