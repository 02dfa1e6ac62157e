"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is checkpointed as Parquet and read back by the next, so losing an executor recomputes
only part of one stage, and an interrupted run resumes after the last completed stage.

Every stage handles texts of any length without truncation and returns empty output for empty
input. All but the last preserve their input columns, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.llm import mixing, near_dedup, queries, substring_dedup, toxicity
from pantrylens.session import build_session
from pantrylens.sources.files import Folder
from pantrylens.sources.tables import ensure_min_partitions
from pantrylens.sources.workspace import new_folder


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a span tagger trained on the labelled data in `sf_dir`.

    Null and empty texts are kept. Only the text is scored, so duplicate rows get the same result.
    """
    model = queries.fit_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(
        ensure_min_partitions(docs), model, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Identical rows are deduplicated. Texts with no words are not near duplicates of each other, and
    a row with a null id only matches an identical row with a null id.
    """
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents left with no words.

    Null or empty texts and rows with a null id are unchanged. Duplicate rows get the same edits.
    """
    return _refresh_char_counts(substring_dedup.deduplicate_substrings(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and interleave the documents.

    Upsampled documents keep their id. Null is treated as its own source, duplicate rows and rows
    with a null id count as ordinary rows, and texts with no words are dropped.
    """
    return _refresh_char_counts(mixing.apply_mix(docs, queries.plan_weighted_mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of token ids, preserving the mix order.

    Every row is packed regardless of id. A null or empty text yields only the end-of-document id.
    """
    return queries.build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result.

    Stage results are written to `output`, or to a new subfolder of the shared workspace. Stages
    already completed there are skipped.
    """
    folder = Folder(spark, output or new_folder(spark, "corpus"))
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        success_marker = f"{name}.json"
        if not folder.holds(success_marker):
            attempt_path = f"{name}/attempt-{len(folder.subfolders(name))}"
            stage(spark, docs, sf_dir).write.parquet(folder.child(attempt_path))
            folder.write_json(success_marker, {"table": attempt_path})
        docs = spark.read.parquet(
            folder.child(folder.read_json(success_marker)["table"])
        )
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    args = parser.parse_args()
    packed_df = run(build_session("corpus-pipeline"), args.data_dir, args.output)
    packed_df.agg(
        F.count_distinct("sequence_id").alias("sequences"), F.sum("length")
    ).show()


if __name__ == "__main__":
    main()
