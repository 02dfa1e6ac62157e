"""Infer token-level toxicity labels from document-level labels.

A cue is a word or stem that is significantly overrepresented in toxic documents and rare in clean
ones. Occurrences are deduplicated by their left and right neighbours, so that duplicate documents
do not turn ordinary words into cues.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pantrylens.llm.token_features import PREFIX_LENGTHS, Tokens
from pantrylens.llm.words import HASH_MULTIPLIER

# Minimum ratio of a cue's frequency in toxic text to its frequency in clean text.
MIN_ENRICHMENT = 15
# Expected number of false positive cues for each type of token form.
EXPECTED_FALSE_CUES = 0.1


def label_by_cues(
    batches: Sequence[Tokens], is_toxic: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return a mask for each batch that marks the cue tokens in toxic documents."""
    if not batches:
        return []
    pairs = zip(batches, is_toxic, strict=True)
    in_toxic = np.concatenate([labels[tokens.words.owners] for tokens, labels in pairs])
    is_first = ~pd.Index(
        np.concatenate([*map(_hash_contexts, batches)]) + in_toxic
    ).duplicated()
    is_cue = np.zeros(len(in_toxic), bool)
    for kind in PREFIX_LENGTHS:
        codes, forms = pd.factorize(
            np.concatenate([t.form(kind) for t in batches]), size_hint=1024
        )
        toxic_counts, clean_counts = (
            np.bincount(codes[is_first & class_mask], minlength=len(forms))
            for class_mask in (in_toxic, ~in_toxic)
        )
        is_cue |= _detect_cues(toxic_counts, clean_counts)[codes]
    batch_ends = np.cumsum([len(tokens.hashes) for tokens in batches])
    return np.split(is_cue & in_toxic, batch_ends[:-1])


def _hash_contexts(tokens: Tokens) -> np.ndarray:
    return (
        tokens.neighbours(-1) * HASH_MULTIPLIER + tokens.hashes
    ) * HASH_MULTIPLIER + tokens.neighbours(1)


def _detect_cues(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Flag cues with a likelihood-ratio test of each form's counts against the overall toxic rate.

    To correct for multiple testing, the threshold increases with the number of forms that are
    frequent enough to reach it (Tarone, 1990).
    """
    if not toxic_counts.any() or not clean_counts.any():
        return np.zeros(len(toxic_counts), bool)
    totals = np.maximum(toxic_counts + clean_counts, 1)
    toxic_rate = toxic_counts.sum() / totals.sum()
    llr = sum(
        count * np.log(np.maximum(count, 1) / (totals * expected_rate))
        for count, expected_rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    max_llr = np.sort(totals)[::-1] * -np.log(toxic_rate)
    num_tests = max(
        (max_llr >= np.log(np.arange(1, len(totals) + 1) / EXPECTED_FALSE_CUES)).sum(),
        1,
    )
    is_enriched = toxic_counts / toxic_rate >= MIN_ENRICHMENT * clean_counts / (
        1 - toxic_rate
    )
    return is_enriched & (llr >= np.log(num_tests / EXPECTED_FALSE_CUES))
