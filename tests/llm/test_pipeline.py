"""End-to-end pipeline tests on a synthetic corpus that exercises each of the five stages."""

import json
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pantrylens.llm import queries
from tests.llm.brute_force import unpack, split_words
from tests.llm.texts import EDGE_CASE_TEXTS, replace_random_words, random_words
from tests.support import SimulatedCrash, append_parquet_file

COLUMNS = "doc_id bigint, text string, source string, n_chars bigint, score string, row string"
LABELS = "doc_id bigint, quality int, toxic int"


def write_pipeline_inputs(input_dir, texts, toxic_ids):
    rows = [
        (n, text, [None, "a", "b"][(n or 0) % 3], 0, "mine", None) for n, text in texts
    ]
    append_parquet_file(f"{input_dir}/documents.parquet", rows, COLUMNS)
    append_parquet_file(
        f"{input_dir}/labels.parquet",
        [(n, 1, int(n in toxic_ids)) for n, _ in texts],
        LABELS,
    )
    return input_dir


def test_pipeline_applies_all_stages_and_resumes_after_crash(
    spark, at, monkeypatch, vocabulary
):
    toxic_ids = set(range(0, 200, 8))
    passage = random_words("passage", 60)
    words = {
        n: random_words(n, 80, 400) + ["grubnik", "w1", "grubnik"] * (n in toxic_ids)
        for n in range(200)
    }
    words |= {300: words[1], 301: replace_random_words(words[2], 0, 1)}
    words |= {
        302: random_words(302, 90) + passage,
        303: passage + random_words(303, 90),
    }
    texts = [(n, " ".join(doc_words)) for n, doc_words in words.items()]
    texts += [*enumerate(EDGE_CASE_TEXTS, start=400), texts[5], (None, "no id")]
    input_dir = write_pipeline_inputs(at("data"), texts, toxic_ids)

    def simulate_crash(*_):
        raise SimulatedCrash

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], ("stopped", simulate_crash)]
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, input_dir, at("run"))
    completed_stages = [(name, simulate_crash) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    pieces = corpus_pipeline.run(spark, input_dir, at("run")).collect()

    def read_stage_output(stage_name):
        table = json.loads(Path(at(f"run/{stage_name}.json")).read_text())["table"]
        stage_df = spark.read.parquet(at(f"run/{table}"))
        assert (
            stage_df.dtypes == queries.read_table(spark, input_dir, "documents").dtypes
        )
        return stage_df.collect()

    filtered, near_deduped, substring_deduped, mixed = (
        read_stage_output(name) for name, _ in stages[:4]
    )
    assert {row.doc_id for row in filtered} == {n for n, _ in texts} - toxic_ids
    assert {row.doc_id for row in near_deduped} == {row.doc_id for row in filtered} - {
        300,
        301,
    }
    assert len(near_deduped) == len(substring_deduped) == len(filtered) - 3
    deduped_words = {row.doc_id: split_words(row.text) for row in substring_deduped}
    assert (deduped_words[302], deduped_words[303]) == (words[302], words[303][60:])
    total_words = sum(map(len, deduped_words.values()))
    for source, share in (("a", 1 / 6), ("b", 2 / 6), (None, 3 / 6)):
        sampled_words = sum(
            len(split_words(row.text)) for row in mixed if row.source == source
        )
        assert sampled_words == pytest.approx(share * total_words, abs=0.5)
    assert all(row.n_chars == len(row.text) and row.score == "mine" for row in mixed)
    tokenizer = Tokenizer.from_file(vocabulary(queries.PACKING_TOKENIZER_FILE))
    expected = [(row.doc_id, [*tokenizer.encode(row.text).ids, 2]) for row in mixed]
    assert sorted(unpack(pieces, 4096), key=str) == sorted(expected, key=str)


def test_empty_corpus_produces_no_sequences(spark, at):
    assert (
        corpus_pipeline.run(
            spark, write_pipeline_inputs(at("data"), [], set())
        ).collect()
        == []
    )
