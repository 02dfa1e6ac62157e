"""Deterministic sampling with hard size limits, for fitting dictionaries and classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.llm.tables import settle
from pantrylens.operators.ordering import top_per_group

# Maximum fraction of the byte budget for a single text. Longer texts are excluded.
MAX_TEXT_SHARE = 0.25


def sample_texts(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect rows with distinct, untruncated `text`, up to `max_rows` and `max_bytes` per `label`.

    Rows are sampled by text hash, so the result does not depend on input order.
    """
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    hashed = df.filter(text_bytes <= max_bytes * MAX_TEXT_SHARE).withColumn(
        "draw", F.xxhash64("text")
    )
    sizes = hashed.groupBy("label", "draw").agg(F.max(text_bytes).alias("bytes"))
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    sampled_hashes = (
        _take_lowest_hashes(sizes, max_rows)
        .withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= max_bytes)
    )
    sample = (
        hashed.join(F.broadcast(sampled_hashes), ["label", "draw"], "left_semi")
        .groupBy("label", "draw")
        .agg(F.min(F.struct(*df.columns)).alias("row"))
        .select("draw", "row.*")
    )
    sorted_sample = sample.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    return sorted_sample.drop_columns("draw")


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect `text` and `label` for up to `max_rows` documents and `max_bytes` per label.

    `labels` has `doc_id` and `label`. Only labels 0 and 1 are used, and ids with both are excluded.
    Ids are sampled before any text is read, so the corpus is scanned once and is not shuffled.
    """
    consistent_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_ids = _take_lowest_hashes(
        consistent_labels.withColumn("draw", F.xxhash64("doc_id")), max_rows
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    return sample_texts(
        settle(texts.select("text", "label"), "examples"), max_rows, max_bytes
    )


def _take_lowest_hashes(df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` rows per label with the lowest `draw`, a distinct 64-bit hash.

    Hashes are uniformly distributed, so the cutoff can be estimated from each label's row count.
    Prefiltering leaves only about twice the requested number of rows to rank.
    """
    df = settle(df, "draws")
    label_counts = F.broadcast(df.groupBy("label").count())
    below_cutoff = F.col("draw") / 2.0**64 + 0.5 <= (2 * limit + 100) / F.col("count")
    return top_per_group(
        df.join(label_counts, "label").filter(below_cutoff), "label", ["draw"], limit
    )
