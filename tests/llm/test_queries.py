"""Tests for the corpus queries on the sample tables."""

import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pantrylens.llm import queries, queries_sql
from tests.llm import brute_force as plain
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(duck):
    return dict(
        duck.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
        ).fetchall()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["archives", "near_duplicates", "repeats", "search"],
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches_sql(query(spark, data_dir), duck, statement)


@pytest.mark.parametrize(
    ("query", "kind", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_accuracy_on_held_out_labels(
    spark, data_dir, duck, texts, query, kind, threshold
):
    result = query(spark, data_dir).toPandas().sort_values("doc_id")
    assert list(result.doc_id) == list(texts)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    ]
    assert result.score.between(0, 1).all()
    assert (result.predicted == (result.score >= threshold)).all()
    holdout = result[result.held_out].merge(
        duck.sql(f"FROM labels WHERE {kind} IS NOT NULL").df()
    )
    assert (holdout.predicted == holdout[kind]).mean() >= 0.9
    assert (holdout.predicted == holdout[kind]).groupby(
        holdout[kind]
    ).mean().min() >= 0.6
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, data_dir, kind).collect()
    }
    assert training_ids.isdisjoint(holdout.doc_id)


def test_quality_rule_verdicts(spark, data_dir, duck, texts):
    rows = collect_sorted_rows(queries.quality_rule_verdicts(spark, data_dir))
    assert [row[:6] for row in rows] == [
        (n, *plain.text_counts(text)) for n, text in texts.items()
    ]
    quality_labels = dict(
        duck.sql("SELECT doc_id, quality = 1 FROM labels WHERE quality >= 0").fetchall()
    )
    label_matches = []
    for doc_id, n_words, *_, n_repeat_words, base_failed, passed, _ in rows:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert not (passed and base_failed)
        if doc_id in quality_labels and not base_failed:
            label_matches.append(passed == quality_labels[doc_id])
    assert np.mean(label_matches) > 0.98


def test_document_token_counts(spark, data_dir, texts, vocabulary):
    tokenizer = SentencePieceProcessor(
        model_file=vocabulary(queries.COUNTING_TOKENIZER_FILE)
    )
    token_counts = map(len, tokenizer.encode(list(texts.values())))
    assert collect_sorted_rows(
        queries.document_token_counts(spark, data_dir).drop("n_direct")
    ) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in zip(texts, token_counts, strict=True)
    ]


def test_packed_pieces(spark, data_dir, texts, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary(queries.PACKING_TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        n: np.array([*encoding.ids, 2], "<u4")
        for n, encoding in zip(texts, encodings, strict=True)
    }
    pieces = queries.packed_pieces(spark, data_dir).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        n: len(token_ids[n]) for n in token_ids
    }
    for group_key, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        assert (
            pieces.groupby(group_key).length.cumsum() - pieces.length
            == pieces[offset_col]
        ).all()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    tokens_per_sequence = pieces.groupby("sequence_id").length.sum()
    assert (
        tokens_per_sequence.max() <= 4096 and tokens_per_sequence.mean() > 0.95 * 4096
    )


def test_source_mix(spark, data_dir, texts):
    result = queries.source_mix(spark, data_dir).toPandas().sort_values("doc_id")
    assert list(result["size"]) == [
        len(plain.split_words(text)) for text in texts.values()
    ]
    assert (result.taken <= 3 * result["size"]).all()
    aggregations = {"size": "sum", "taken": "sum", "target": "max"}
    source_stats = result.groupby("source", dropna=False).agg(aggregations)
    sizes = dict(enumerate(source_stats["size"]))
    targets = plain.capped_targets(
        sizes, {i: 1 + i % 3 for i in sizes}, sum(sizes.values())
    )
    assert list(source_stats.target) == pytest.approx([targets[i] for i in sizes])
    assert (source_stats.taken - source_stats.target).abs().max() <= 0.5
