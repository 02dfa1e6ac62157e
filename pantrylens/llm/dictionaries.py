"""Train Zstandard dictionaries deterministically from any number of samples."""

import math
from collections.abc import Sequence

import zstandard

# Default dictionary size of the zstd CLI.
DICTIONARY_BYTES = 112_640
# Approximate minimum input that the trainer accepts.
MIN_SAMPLES = 16
MIN_SAMPLE_BYTES = 16


def train_dictionary(samples: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most `size` bytes, padding and repeating samples as needed."""
    samples = [sample.ljust(MIN_SAMPLE_BYTES) for sample in samples or [b""]]
    samples *= math.ceil(MIN_SAMPLES / len(samples))
    dictionary = zstandard.train_dictionary(
        size, samples, k=200, d=8, split_point=1.0, level=level
    )
    return dictionary.as_bytes()
