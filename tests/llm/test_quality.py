"""Tests for the compression classifier, bounded sampling and quality rules on synthetic text."""

import pytest
from pyspark.sql import functions as F

from pantrylens.llm.compression_classifier import fit_classifier, score_quality
from pantrylens.llm.quality_rules import COUNTS, Rule, apply_rules
from pantrylens.llm.sampling import sample_labelled
from pantrylens.sources.tables import create_local_dataframe
from tests.llm.brute_force import text_counts
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

LABELS = "doc_id bigint, label int"


def test_classifier_separates_held_out_texts(spark, corpus):
    texts = {
        n: (" the " if n % 4 else "### ").join(random_words(n, 20 + n % 90))
        for n in range(300)
    }
    labels_df = create_local_dataframe(
        spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS
    )
    classifier = fit_classifier(corpus(texts), labels_df)
    assert classifier == fit_classifier(
        corpus(texts).repartition(5), labels_df.repartition(3)
    )
    texts[1000] = texts[1] + "### ".join(random_words("tail", 200_000))
    scores = dict(
        score_quality(corpus(texts), classifier).select("doc_id", "score").collect()
    )
    assert all(
        (scores[n] > 0.8) if n % 4 else (scores[n] < 0.2) for n in texts if n >= 200
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(4, 1), (5, 1)], 0.5, 1)]
)
def test_scores_edge_case_rows_with_insufficient_labels(
    spark, corpus, labels, low, high
):
    docs = corpus([*enumerate(EDGE_CASE_TEXTS), (None, "one"), (4, "one")])
    docs = with_conflicting_columns(docs, "score", "label")
    classifier = fit_classifier(docs, create_local_dataframe(spark, labels, LABELS))
    rows = score_quality(docs, classifier).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(low <= row.score <= high and row.label == "mine" for row in rows)
    assert (
        len({(row.text or "", row.score) for row in rows}) == len(EDGE_CASE_TEXTS) - 1
    )
    assert score_quality(docs.limit(0), classifier).collect() == []


def test_sample_respects_size_limits_and_skips_invalid_labels(spark, corpus):
    texts = {n: f"{n:0100}" for n in range(100)} | dict.fromkeys(
        range(100, 200), "copy"
    )
    rows = [(n, int(n >= 100)) for n in texts] + [(n, 1) for n in range(50)]
    labels_df = create_local_dataframe(
        spark, [*rows, (None, 1), (60, None), (61, 7), (999, 0)], LABELS
    )
    row_limited, byte_limited = (
        sample_labelled(corpus(texts), labels_df, *limits)
        .to_pandas()
        .groupby("label")
        .text.agg(list)
        for limits in ((30, 10**6), (1000, 1250))
    )
    assert (len(row_limited[0]), len(byte_limited[0]), row_limited[1]) == (
        30,
        12,
        ["copy"],
    )
    assert min(map(int, row_limited[0])) >= 50


def test_text_counts_match_brute_force(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "#*$%&|<> +\n" * 2,
    ]
    texts += [
        "x\n\n \n \nx\nx \nx\r\n x\n",
        " ".join(random_words(0, 100_000, vocabulary=60)),
    ]
    texts += ["\n".join(random_words(seed, 40, vocabulary=4)) for seed in range(20)]
    actual = collect_sorted_rows(
        apply_rules(corpus(enumerate(texts))).select("doc_id", *COUNTS)
    )
    assert actual == [(n, *text_counts(text)) for n, text in enumerate(texts)]


def test_reports_each_failed_rule_by_name(corpus):
    words = [
        f"The {word} of" if n % 9 == 0 else word
        for n, word in enumerate(random_words(0, 120))
    ]
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    cases = {
        "": "\n".join(lines),
        "n_words": lines[0],
        "mean_word_length": " ".join(word + "e" * 12 for word in words),
        "symbol_ratio": " ".join(f"{word}#" for word in words),
        "stop_word_ratio": " ".join(random_words(0, 120)),
        "repeat_word_ratio": " ".join(words * 2),
        "dup_line_ratio": "\n".join([*lines, *["menu"] * 20]),
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... \r" for line in lines),
    }
    results = apply_rules(corpus(enumerate(cases.values()))).sort("doc_id").collect()
    assert [",".join(row.failed_rules) for row in results] == list(cases)
    assert [row.kept for row in results] == [not failed_rule for failed_rule in cases]


def test_rules_compile_to_plan_without_shuffle_or_python_udfs(spark, corpus, at):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b c"), (3, None)]
    corpus(rows).write.parquet(at("docs"))
    docs = with_conflicting_columns(
        spark.read.parquet(at("docs")), "KEPT", "_fields", "words"
    )
    result_df = apply_rules(docs, [Rule("n_words", 2, 2)])
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Exchange", "Python", "Arrow", "Generate")
    )
    assert collect_sorted_rows(
        result_df.where(F.col("kept")).select("doc_id", "_fields")
    ) == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert (
        apply_rules(docs, []).where("NOT kept").collect()
        == apply_rules(docs.limit(0)).collect()
    )
    with pytest.raises(ValueError, match="unknown measures"):
        apply_rules(docs, [Rule("charm", 1)])
