"""Tests for CRF inference against brute force, and for the toxicity tagger on synthetic insults."""

import itertools

import numpy as np
import pytest
from numpy.testing import assert_allclose

from pantrylens.llm import crf, toxicity
from pantrylens.sources.tables import create_local_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import collect_sorted_rows

INSULTS = ["grubnik", "snarfwit", "blötz"]
LABELS = "doc_id bigint, label int"


def make_text(seed, is_toxic):
    words = random_words(seed, 40 + seed % 50, vocabulary=300)
    if is_toxic:
        words[5], words[30] = INSULTS[seed % 3], INSULTS[seed % 2]
    return " ".join(words)


def brute_force_marginals(scores, transitions):
    """Enumerate all label sequences to get token marginals and the expected count of 1-1 transitions."""
    label_sequences = np.array(list(itertools.product([0, 1], repeat=len(scores))), int)
    padded = np.pad(label_sequences, [(0, 0), (1, 1)])
    weights = np.exp(
        label_sequences @ scores
        + transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)
    )
    weights /= weights.sum()
    return weights @ label_sequences, weights @ (padded[:, :-1] * padded[:, 1:]).sum(
        axis=1
    )


@pytest.mark.parametrize("block", [2, 128])
@pytest.mark.parametrize("stickiness", [0, 8])
def test_forward_backward_matches_brute_force(monkeypatch, block, stickiness):
    monkeypatch.setattr(crf, "BLOCK_TOKENS", block)
    rng = np.random.default_rng(block)
    bounds = np.array([0, 0, 11, 12, 12, 20])
    transitions = rng.normal(size=(2, 2)) + stickiness * np.eye(2)
    model = crf.LinearChainCRF(rng.normal(size=30), transitions)
    sequences = crf.TokenSequences(rng.integers(0, 30, (3, 20)), bounds)
    scores = np.split(model.weights[sequences.features].sum(axis=0), bounds[1:-1])
    marginals, pair_counts = zip(
        *(brute_force_marginals(seq_scores, transitions) for seq_scores in scores),
        strict=True,
    )
    assert_allclose(model.posterior(sequences)[0], np.concatenate(marginals))
    assert_allclose(model.posterior(sequences)[1], sum(pair_counts))


def test_fit_on_documents_learns_toxic_spans(spark, corpus):
    texts = {n: make_text(n, n % 5 == 0) for n in range(400)}
    # Near-duplicates of one toxic text must not make its benign words score as toxic.
    texts |= {
        n: f"{texts[0]} harmless rarity {texts[1]} w{n % 300}" for n in range(-100, 0)
    }
    labels_df = create_local_dataframe(
        spark, [(n, int(n < 0 or n % 5 == 0)) for n in range(-100, 300)], LABELS
    )
    model = toxicity.fit_on_documents(corpus(texts), labels_df)
    filler = " ".join(random_words("filler", 200_000, vocabulary=300))
    texts |= {
        1000: "é😀 w1, “GRUBNIK” w2 w3 BLÖTZ!",
        1001: filler,
        1002: "harmless rarity",
    }
    texts[1005] = f"{filler} {' '.join(make_text(n, True) for n in range(2000, 4000))}"
    rows = {
        row.doc_id: row
        for row in toxicity.score_toxicity(corpus(texts), model).collect()
    }
    assert [
        n for n in rows if n >= 300 and (rows[n].score >= 0.5) != (n % 5 == 0)
    ] == []
    assert [texts[1000][span.start : span.end] for span in rows[1000].spans] == [
        "GRUBNIK",
        "BLÖTZ",
    ]


def test_fit_on_spans_learns_toxic_phrases_of_benign_words(spark, corpus):
    examples = [(None, None), ("", [])]
    for i in range(240):
        context = " ".join(random_words(i, 8, 50))
        phrase = ["wet sock", "wet road", "red sock"][i % 3]
        spans = [{"start": len(context) + 3, "end": len(context) + 11}] * (
            phrase == "wet sock"
        )
        examples.append((f"{context} é {phrase} {context}", spans))
    schema = "text string, spans array<struct<start: int, end: int>>"
    model = toxicity.fit_on_spans(create_local_dataframe(spark, examples, schema))
    unseen_df = corpus({1: "a wet sock!", 2: "a red sock on a wet road"})
    scored_df = toxicity.score_toxicity(unseen_df, model)
    actual_df = scored_df.selectExpr(
        "doc_id", "score >= 0.5", "filter(spans, s -> s.probability > 0.5)"
    )
    assert [
        (*row[:2], [span[:2] for span in row[2]]) for row in sorted(actual_df.collect())
    ] == [
        (1, True, [(2, 10)]),
        (2, False, []),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 1)], [(4, 1), (5, 1)], [(4, 0), (None, 1)]]
)
def test_drop_toxic_keeps_edge_case_rows_when_labels_are_uninformative(
    spark, corpus, labels
):
    docs_df = with_conflicting_columns(
        corpus([*enumerate(EDGE_CASE_TEXTS), (None, "one"), (4, "one")]), "score", "row"
    )
    model = toxicity.fit_on_documents(
        docs_df, create_local_dataframe(spark, labels, LABELS)
    )
    assert collect_sorted_rows(
        toxicity.drop_toxic(docs_df, model)
    ) == collect_sorted_rows(docs_df)
    assert toxicity.score_toxicity(docs_df.limit(0), model).collect() == []
