"""Score text quality by comparing compressed sizes under two Zstandard dictionaries."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pantrylens.llm.batches import Columns, with_text_results
from pantrylens.llm.calibration import apply_calibration, fit_calibration
from pantrylens.llm.dictionaries import DICTIONARY_BYTES, train_dictionary
from pantrylens.llm.sampling import sample_labelled

# Long texts mostly match their own content, not the dictionary. Chunking weights all parts equally.
CHUNK_BYTES = 1024
# Added to every length so that a byte or two cannot dominate the score of a very short text.
SMOOTHING_BYTES = 64
# Savings above this scale logarithmically so that outliers do not flatten the calibration curve.
SAVING_SCALE = 0.01
FOLDS = 4


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries for bad and good text, with logistic calibration weights."""

    bad: bytes
    good: bytes
    level: int
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Return three features per text: the scaled relative saving of the good dictionary over
        the bad one, the fraction of the size due to smoothing, and an intercept term.
        """
        bad_sizes, good_sizes = (
            self._compressed_sizes(texts, d) for d in (self.bad, self.good)
        )
        sizes = np.array([len(text) + SMOOTHING_BYTES for text in texts], float)
        saving = np.arcsinh((bad_sizes - good_sizes) / sizes / SAVING_SCALE)
        return np.stack([saving, SMOOTHING_BYTES / sizes, np.ones(len(texts))], axis=1)

    def _compressed_sizes(self, texts: list[bytes], dictionary: bytes) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            self.level, zstandard.ZstdCompressionDict(dictionary)
        )

        def get_compressed_size(text: bytes) -> int:
            starts = range(0, len(text), CHUNK_BYTES)
            return sum(
                len(compressor.compress(text[i : i + CHUNK_BYTES])) for i in starts
            )

        return np.fromiter(map(get_compressed_size, texts), float)


def fit_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_docs: int = 3000,
    sample_bytes: int = 10 << 20,
    dictionary_bytes: int = DICTIONARY_BYTES,
    level: int = 3,
) -> CompressionClassifier:
    """Train on `docs_df` (`doc_id`, `text`) and `labels_df` (`doc_id`, `label`: 1 good, 0 bad).

    Uses at most `sample_docs` distinct texts and `sample_bytes` per label. A dictionary overfits
    its training texts, so calibration is fitted on out-of-fold features. With no labels every text
    scores 0.5, and with a single class all scores are biased towards that class.
    """
    sample = sample_labelled(docs_df, labels_df, sample_docs, sample_bytes)
    texts = np.array(_as_bytes(sample["text"]), object)
    is_good = sample["label"].to_numpy() == 1

    def train(train_mask: np.ndarray) -> CompressionClassifier:
        bad_dict, good_dict = (
            train_dictionary(
                texts[train_mask & class_mask].tolist(), dictionary_bytes, level
            )
            for class_mask in (~is_good, is_good)
        )
        return CompressionClassifier(bad_dict, good_dict, level)

    folds = np.arange(len(texts)) % FOLDS
    features = np.empty((len(texts), 3))
    for fold in range(FOLDS):
        features[folds == fold] = train(folds != fold).evidence(
            texts[folds == fold].tolist()
        )
    return replace(
        train(np.ones(len(texts), bool)), weights=fit_calibration(features, is_good)
    )


def score_quality(docs_df: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add `score`, the probability that the full `text` is good, and the underlying `saving`.

    Existing columns with these names are replaced, and all others pass through. Null text is scored
    as an empty string. Identical texts get identical scores, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> Columns:
        features = classifier.evidence(_as_bytes(texts))
        return [
            apply_calibration(features, classifier.weights),
            np.sinh(features[:, 0]) * SAVING_SCALE,
        ]

    return with_text_results(
        docs_df, ["text"], score_batch, "score double, saving double"
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
