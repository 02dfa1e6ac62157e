"""Resumable end-to-end pipeline from a raw export to stored cluster labels."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from pantrylens.catalogue import CLUSTER_COUNT, KEY, SEED
from pantrylens.clustering.scoring import label
from pantrylens.plans.ingest import ingest_export
from pantrylens.plans.mart import write_clean_table
from pantrylens.plans.reporting import Report, report
from pantrylens.plans.training import train_model
from pantrylens.sources.files import Folder
from pantrylens.sources.labels import CATALOGUE_SOURCE, LabelStore
from pantrylens.sources.models import load_model
from pantrylens.sources.store import StoredTable

# Artifact paths, relative to the run's output directory.
COLLECTION = "collection"
FEATURES = "features"
MODEL = "model"
LABELS = "labels"
PROGRESS_FILE = "progress.json"


def cluster_catalogue(
    spark: SparkSession,
    export: str,
    output: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
) -> Report:
    """Ingest and clean an export, train and save a model, then reload it to label the products.

    An interrupted run resumes after its last completed stage. If the previous run completed or
    used different arguments, a new run starts.

    Args:
        export: A TSV file with a header row, or a directory of such files.
        output: Output directory for the raw collection, cleaned table, model and label store.
        k: Number of clusters.
        seed: Random seed for centroid initialization.
    """
    output_dir = Folder(spark, output)
    collection_path, features_path, model_path, labels_path = map(
        output_dir.child, (COLLECTION, FEATURES, MODEL, LABELS)
    )
    stages: dict[str, Callable[[], Report]] = {
        "ingest": partial(ingest_export, spark, export, collection_path),
        "clean": partial(write_clean_table, spark, collection_path, features_path),
        "train": partial(train_model, spark, features_path, model_path, k, seed),
        "score": partial(
            _relabel_all_products, spark, features_path, model_path, labels_path
        ),
    }
    arguments = {"export": export, "k": k, "seed": seed}
    checkpoint = (
        output_dir.read_json(PROGRESS_FILE) if output_dir.holds(PROGRESS_FILE) else {}
    )
    should_resume = checkpoint.get("arguments") == arguments and len(
        checkpoint["finished"]
    ) < len(stages)
    completed_stages = checkpoint["finished"] if should_resume else {}
    progress = {"arguments": arguments, "finished": completed_stages}
    output_dir.write_json(PROGRESS_FILE, progress, replace=True)
    for name, run_stage in stages.items():
        if name not in completed_stages:
            completed_stages[name] = run_stage()
            output_dir.write_json(PROGRESS_FILE, progress, replace=True)
    return report("end to end", **completed_stages)


def _relabel_all_products(
    spark: SparkSession, features: str, model: str, store: str
) -> Report:
    """Score all products and overwrite the label store.

    Each ingestion generates new keys, so labels from previous runs are discarded.
    """
    labels_df = label(
        StoredTable(spark, features).read(), load_model(spark, model), KEY
    )
    label_count = LabelStore(spark, store).start_from(labels_df, CATALOGUE_SOURCE)
    return report("score", rows_labelled=label_count)
