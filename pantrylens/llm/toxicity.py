"""Tag toxic spans with a linear-chain conditional random field and use them to score documents."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.batches import (
    Columns,
    list_array,
    find_run_boundaries,
    iter_text_chunks,
    with_text_results,
)
from pantrylens.llm.calibration import apply_calibration, fit_calibration
from pantrylens.llm.crf import LinearChainCRF
from pantrylens.llm.cues import label_by_cues
from pantrylens.llm.sampling import sample_labelled, sample_texts
from pantrylens.llm.token_features import FEATURE_BITS, Tokens
from pantrylens.llm.words import concat_ranges

SAMPLE_DOCS = 2500
SAMPLE_BYTES = 6 << 20
TRAINING_CHUNK_BYTES = 1 << 17
TRAINING_STEPS = 60
FOLDS = 3
LEARNING_RATE = 0.5
# Prior log-odds of starting a span. A model with no training examples relies on this alone.
INITIAL_SPAN_START_WEIGHT = -7.0
# Minimum marginal for a span token, so that low probabilities do not accumulate in long texts.
MIN_MARGINAL = 0.1
# Fallback when either class is missing: one high-confidence token makes a text toxic.
DEFAULT_CALIBRATION_WEIGHTS = (10.0, 0.0, -4.0)

RESULT_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)


class ToxicityModel(NamedTuple):
    """A span tagger and the calibration weights that map token marginals to a document score."""

    tagger: LinearChainCRF
    calibration: tuple[float, ...]


def fit_on_spans(
    examples: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on rows of `text` and toxic `spans`, each with `start` and `end` code point offsets.

    Tokens that overlap a span are labelled toxic. Texts with and without spans are each sampled up
    to `sample_docs` distinct texts and `sample_bytes`. Null `spans` are treated as empty.
    """
    spans = F.filter("spans", lambda span: span["start"] < span["end"])
    has_spans = F.when(F.size(spans) > 0, 1).otherwise(0)
    labelled = examples.select("text", spans.alias("spans"), has_spans.alias("label"))
    chunks = _split_training_batches(sample_texts(labelled, sample_docs, sample_bytes))
    batches = [Tokens.of(chunk["text"]) for chunk in chunks]
    pairs = zip(batches, chunks, strict=True)
    token_labels = [
        _label_tokens_from_spans(tokens, chunk["spans"]) for tokens, chunk in pairs
    ]
    return _fit(
        batches, token_labels, [chunk["label"].to_numpy() == 1 for chunk in chunks]
    )


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 toxic, 0 clean).

    Token labels are inferred by the `cues` module. Each class is sampled up to `sample_docs`
    distinct texts and `sample_bytes`. If either class is missing, the model flags nothing as toxic.
    """
    chunks = _split_training_batches(
        sample_labelled(docs, labels, sample_docs, sample_bytes)
    )
    batches = [Tokens.of(chunk["text"]) for chunk in chunks]
    is_toxic = [chunk["label"].to_numpy() == 1 for chunk in chunks]
    return _fit(batches, label_by_cues(batches, is_toxic), is_toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxic `spans` and a toxicity probability `score`, computed over each full `text`.

    A span has 0-based `start` and `end` code point offsets, and its maximum marginal as
    `probability`. The score is a calibrated function of the sum and density of marginals in spans.

    Existing columns with these names are overwritten, and all others pass through. A null or empty
    text has no spans and gets the same score as any text without spans. Identical texts get
    identical scores, and empty input produces empty output.
    """
    return with_text_results(
        docs,
        ["text"],
        lambda texts: _tag_toxic_spans(texts, model),
        RESULT_SCHEMA,
        portion_bytes=1 << 20,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _split_training_batches(sample: pa.Table) -> list[pa.RecordBatch]:
    chunk_bytes = min(TRAINING_CHUNK_BYTES, sample["text"].nbytes // (2 * FOLDS) + 1)
    return list(iter_text_chunks(sample.combine_chunks().to_batches(), chunk_bytes))


def _fit(
    batches: Sequence[Tokens],
    token_labels: Sequence[np.ndarray],
    is_toxic: Sequence[np.ndarray],
) -> ToxicityModel:
    """Fit the tagger and calibrate on held-out folds, as it is overconfident on training data."""
    examples = [
        (tokens.chains(), tags)
        for tokens, tags in zip(batches, token_labels, strict=True)
    ]

    def train(holdout_fold: int | None = None) -> LinearChainCRF:
        train_set = [
            example for i, example in enumerate(examples) if i % FOLDS != holdout_fold
        ]
        epochs = max(TRAINING_STEPS // max(len(train_set), 1), 1)
        untrained = LinearChainCRF.untrained(
            1 << FEATURE_BITS, INITIAL_SPAN_START_WEIGHT
        )
        return untrained.fit(train_set, epochs, LEARNING_RATE)

    if not any(map(np.any, token_labels)) or all(map(np.all, is_toxic)):
        return ToxicityModel(train(), DEFAULT_CALIBRATION_WEIGHTS)
    taggers = [train(fold) for fold in range(FOLDS)]
    features = [
        _calibration_features(taggers[i % FOLDS].marginals(sequences), sequences.bounds)
        for i, (sequences, _) in enumerate(examples)
    ]
    return ToxicityModel(
        train(), fit_calibration(np.vstack(features), np.concatenate(is_toxic))
    )


def _calibration_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's expected toxic token count and percentage (saturating) and a bias term."""
    flagged = np.flatnonzero(marginals >= MIN_MARGINAL)
    text_indices = np.searchsorted(bounds, flagged, side="right") - 1
    expected = np.bincount(text_indices, marginals[flagged], minlength=len(bounds) - 1)
    percent = 100 * expected / np.maximum(np.diff(bounds), 1)
    columns = expected / (1 + expected), percent / (1 + percent), np.ones(len(expected))
    return np.stack(columns, axis=1)


def _label_tokens_from_spans(tokens: Tokens, spans: pa.ListArray) -> np.ndarray:
    words, flat_spans = tokens.words, spans.flatten()
    text_indices = pc.list_parent_indices(spans).to_numpy()
    text_starts = tokens.characters(words.text_bounds)[text_indices]
    starts, ends = (
        text_starts + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    first = np.searchsorted(tokens.characters(words.ends), starts, side="right")
    end = np.searchsorted(tokens.characters(words.starts), ends)
    first, end = (
        np.clip(n, words.bounds[text_indices], words.bounds[text_indices + 1])
        for n in (first, end)
    )
    labels = np.zeros(len(words.starts), bool)
    labels[concat_ranges(first, end - first)] = True
    return labels


def _tag_toxic_spans(texts: pa.Array, model: ToxicityModel) -> Columns:
    tokens = Tokens.of(texts)
    marginals = model.tagger.marginals(tokens.chains())
    words = tokens.words
    flagged = np.flatnonzero(marginals >= MIN_MARGINAL)
    text_indices = np.searchsorted(words.bounds, flagged, side="right") - 1
    runs = find_run_boundaries(text_indices, flagged - np.arange(len(flagged)))
    span_probs = np.maximum.reduceat(marginals[flagged], runs[:-1])
    text_indices = text_indices[runs[:-1]]
    first = flagged[runs[:-1]]
    last = flagged[runs[1:] - 1]

    scores = apply_calibration(
        _calibration_features(marginals, words.bounds), model.calibration
    )
    text_starts = tokens.characters(words.text_bounds[text_indices])
    starts = tokens.characters(words.starts[first]) - text_starts
    ends = tokens.characters(words.ends[last]) - text_starts
    spans = pa.StructArray.from_arrays(
        [starts, ends, span_probs], ["start", "end", "probability"]
    )
    return [
        scores,
        list_array(np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans),
    ]
