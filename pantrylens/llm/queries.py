"""Corpus operators applied to a directory of Parquet tables, as functions of (spark, data_dir).

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding). Tokenizer files are read from
`tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.llm import (
    compression_classifier,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    substring_dedup,
    token_counts,
    top_k,
    toxicity,
    warc,
)
from pantrylens.sources.files import Folder
from pantrylens.sources.workspace import new_folder

COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# Spark's default minimum size for a file split.
MIN_SPLIT_BYTES = 4 << 20


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    pages = warc.read_pages(spark, archive_dir, payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using only training labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "quality")
    classifier = compression_classifier.fit_classifier(docs, labels)
    scored = compression_classifier.score_quality(
        _read_documents(spark, data_dir), classifier
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD), "saving")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_dedup.near_duplicates(_read_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results, including length and repetition checks."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return quality_rules.apply_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        *quality_rules.COUNTS,
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    deduplicated = substring_dedup.remove_repeats(_read_documents(spark, data_dir))
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(single_spaced, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic spans, using only training labels."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    offsets = F.transform(
        "spans", lambda span: F.concat_ws("-", span["start"], span["end"])
    )
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD),
        F.array_join(offsets, ",").alias("offsets"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    model_file = _tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    counts = token_counts.count_tokens(_read_documents(spark, data_dir), model_file)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_direct")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    return build_training_sequences(docs, tokenizer_dir).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 1, 2, 3, 1, 2, ..."""
    mix_plan = plan_weighted_mix(_read_documents(spark, data_dir, "source"))
    return mix_plan.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% evaluation split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read the labels in `label_col`, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxic span tagger on the labelled training documents."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.fit_on_documents(
        docs, read_training_labels(spark, data_dir, "toxic")
    )


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a data mix, assigning `SOURCE_WEIGHTS` to the sources cyclically."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of `CONTEXT_TOKENS`, with token ids and checksums."""
    settings = packing.PackingSettings(END_OF_DOCUMENT, CONTEXT_TOKENS)
    chunks = packing.pack_documents(
        docs, _tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir), settings
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the documents, repartitioning if the input is too small for one split per core."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
    size_bytes = Folder(spark, _table_path(data_dir, "documents")).size()
    n_cores = spark.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if size_bytes < n_cores * MIN_SPLIT_BYTES else docs


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
