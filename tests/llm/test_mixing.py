"""Tests for source mixing: per-source targets, scheduling and output documents."""

from collections import Counter

import pytest

from pantrylens.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from pantrylens.sources.tables import create_local_dataframe
from tests.llm.brute_force import capped_targets, split_words
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
RESULT_COLUMNS = ("doc_id", "source", "size", "source_size", "target", "taken")

SOURCES = ["a"] * 150 + ["B"] * 40 + ["z"] * 2 + ["é"] * 25 + [None] * 30
ROWS = [
    (n, " ".join(random_words(n, 5 + n * 7 % 200)), source)
    for n, source in enumerate(SOURCES)
]
ROWS += [(1000 + n, text, "B") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [(None, "no id", "z"), *[(2000, "same row", "z")] * 2, (2001, None, "")]
ROWS += [(2002, "\n".join(random_words("long", 30_000)), "a")]


@pytest.fixture(scope="module")
def docs(spark):
    df = create_local_dataframe(spark, ROWS, DOCS_SCHEMA)
    return with_conflicting_columns(
        df, "size", "row", "weight", "version", "_take", "name"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))


@pytest.fixture(scope="module")
def taken(mix):
    return mix.taken().select(*RESULT_COLUMNS).collect()


def test_sampled_word_counts_match_capped_source_targets(taken):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(split_words(text))
    weights = {"": 1, "B": 2, "a": 3, "z": 1, "é": 2, None: 3}
    targets = capped_targets(source_sizes, weights, source_sizes.total())
    assert targets["z"] == 3 * source_sizes["z"] and targets["a"] < source_sizes["a"]
    assert Counter((row.doc_id, row.size) for row in taken) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    for row in taken:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_mix_is_independent_of_row_order_and_partitioning(docs, taken):
    shuffled_df = docs.repartition(7)
    result_df = (
        plan_mix(shuffled_df, assign_cyclic_weights(shuffled_df, (1, 2, 3)))
        .taken()
        .select(*RESULT_COLUMNS)
    )
    assert Counter(result_df.collect()) == Counter(taken)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "Loop", "Cartesian")
    )


def test_mixed_documents_match_planned_word_counts(docs, mix, taken):
    mixed_df = apply_mix(docs, mix)
    original_texts = {doc_id: text for doc_id, text, _ in ROWS}
    assert mixed_df.dtypes == docs.dtypes
    word_counts = Counter()
    for row in mixed_df.collect():
        assert original_texts[row.doc_id].startswith(row.text) and row.size == "mine"
        word_counts[row.doc_id] += len(split_words(row.text))
    for row in taken:
        word_counts[row.doc_id] -= row.taken
    assert not any(word_counts.values())


def test_every_schedule_prefix_approximates_source_weights(spark):
    rows = [(n, "word " * 100, "abcd"[n % 4]) for n in range(400)]
    weights_df = create_local_dataframe(
        spark, [("a", 5), ("b", 3), ("c", 2), ("unused", 9)], WEIGHTS_SCHEMA
    )
    mix = plan_mix(create_local_dataframe(spark, rows, DOCS_SCHEMA), weights_df)
    slots = collect_sorted_rows(
        mix.pieces.join(mix.documents, "row").groupBy("slot", "source").sum("length")
    )
    assert len({slot for slot, *_ in slots}) == len(slots) > 1000
    assert (
        Counter(length for *_, length in slots).most_common(1)[0][1] >= len(slots) - 3
    )
    slots_per_source = Counter()
    for n_slots, (_, source, _) in enumerate(slots, start=1):
        slots_per_source[source] += 1
        shares = {"a": 0.5, "b": 0.3, "c": 0.2, "d": 0}
        assert all(
            abs(slots_per_source[name] - share * n_slots) < 4
            for name, share in shares.items()
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["empty", "wordless"]
)
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = create_local_dataframe(spark, rows, DOCS_SCHEMA)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    expected = [(doc_id, source, 0, 0, 0, 0) for doc_id, _, source in rows]
    assert collect_sorted_rows(mix.taken().select(*RESULT_COLUMNS)) == expected
    assert apply_mix(docs, mix).collect() == []
