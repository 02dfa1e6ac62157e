"""Read tables from a data directory and stage copies in the formats the jobs expect."""

import posixpath
from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from pantrylens.clustering.model import ClusterModel
from pantrylens.errors import EmptyInputError
from pantrylens.operators.cleaning import clean, select_by_suffix
from pantrylens.plans.predictions import import_labels
from pantrylens.sources.archive import restore_exports, restore_texts
from pantrylens.sources.delimited import write_tsv
from pantrylens.sources.models import read_registry, save_model
from pantrylens.sources.tables import (
    read_feed,
    create_local_dataframe,
    ensure_min_partitions,
)
from pantrylens.sources.workspace import new_folder

Query = Callable[[SparkSession, str], DataFrame]


def empty_result_on_empty_input(columns: str) -> Callable[[Query], Query]:
    """Make a query return an empty DataFrame with schema `columns` on `EmptyInputError`."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except EmptyInputError:
                return create_local_dataframe(spark, [], columns)

        return wrapper

    return decorator


class Dataset:
    """Accessor for a data directory. Each instance writes only to its own working directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)

    def location(self, table: str) -> str:
        """Return the path of a table."""
        return posixpath.join(self.data_dir, f"{table}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table by name."""
        return self.spark.read.parquet(self.location(name))

    def feed(self, name: str, schema: str) -> DataFrame:
        """Read a delivery log, ready for parsing."""
        return read_feed(self.spark, self.location(name), schema)

    def clean_products(self) -> DataFrame:
        """Return the key and nutrient columns of the raw products, cleaned with exact medians."""
        return clean(select_by_suffix(self.table("products_raw")))

    @cached_property
    def models(self) -> dict[str, ClusterModel]:
        """The registered models, keyed by name."""
        return read_registry(self.spark, self.location("saved_models"))

    def output(self, name: str) -> str:
        """Return a path inside the working directory."""
        return posixpath.join(self._working_folder, name)

    def model_folder(self, name: str = "current") -> str:
        """Save a registered model to the working directory and return its path."""
        path = self.output(f"models/{name}")
        save_model(self.spark, self.models[name], path)
        return path

    def label_store(self) -> str:
        """Initialize a label store from the stored labels and return its path."""
        path = self.output("labels")
        import_labels(self.spark, self.location("products_clusters"), path)
        return path

    def export_files(self) -> str:
        """Restore the archived exports as TSV files and return their directory."""
        path = self.output("exports")
        restore_exports(self.table("export_lines"), path)
        return path

    def training_files(self) -> str:
        """Write the training table as TSV files and return their directory."""
        path = self.output("training")
        write_tsv(ensure_min_partitions(self.table("processed_products")), path)
        return path

    def text_files(self) -> str:
        """Restore the archived texts as plain text files and return their directory."""
        path = self.output("texts")
        restore_texts(self.table("text_files"), path)
        return path

    @cached_property
    def _working_folder(self) -> str:
        return new_folder(self.spark, "query")
