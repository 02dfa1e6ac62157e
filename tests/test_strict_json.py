"""Fuzz tests comparing strict JSON parsing with Python's parser on randomly corrupted input."""

import json
import random

import pytest
from pyspark.sql import functions as F

from pantrylens.functions.strict_json import (
    parse_fields,
    parse_object,
    parse_records,
    get_json_string,
)
from pantrylens.sources.tables import create_local_dataframe

RECORD = '{"id":"a\\n","amount":-1.5e1,"other":[true,null,{"deep":"x"}]}'
FIELDS = {"id": "variant", "amount": "double"}


def corrupt_text(text, count=3000):
    rng, corrupted_texts = random.Random(7), []
    for _ in range(count):
        characters = list(text)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(characters) + 1)
            replacement = rng.choices("[]{},:\"\\' \t\n0.-+eN/", k=rng.randint(0, 1))
            characters[position : position + rng.choice([0, 1, 1, 9])] = replacement
        corrupted_texts.append("".join(characters))
    return corrupted_texts


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def expected_record(element):
    fields = element if isinstance(element, dict) else {}
    record_id = fields.get("id")
    amount = fields.get("amount")
    return record_id if type(record_id) is str else None, (
        amount if type(amount) in (int, float) else None
    )


def test_object_validation_matches_python_parser(spark):
    df = create_local_dataframe(
        spark, [(text,) for text in corrupt_text(RECORD)], "text string"
    )
    text_col = F.col("text")
    parsed_cols = (
        parse_fields(text_col),
        parse_object(text_col, {"id": "string"}),
        parse_object(text_col, {}),
    )
    for raw_json, *actual in df.select(
        text_col, *map(F.isnotnull, parsed_cols)
    ).collect():
        assert actual == [isinstance(try_parse_json(raw_json), dict)] * 3, raw_json


def test_array_parsing_matches_python_parser(spark):
    df = create_local_dataframe(
        spark, [(text,) for text in corrupt_text(f"[{RECORD},{RECORD}]")], "text string"
    )
    records_col = F.transform(
        parse_records(F.col("text"), FIELDS),
        lambda record: F.struct(get_json_string(record["id"]), record["amount"]),
    )
    for raw_json, actual in df.select("text", records_col).collect():
        parsed = try_parse_json(raw_json)
        expected = [*map(expected_record, parsed)] if isinstance(parsed, list) else None
        assert actual == expected, raw_json


def records_of(df):
    record_col = F.explode_outer(parse_records(F.col("text"), FIELDS)).alias("record")
    return df.select(record_col).select(
        get_json_string(F.col("record.id")), "record.amount"
    )


def test_rejects_input_that_escapes_json_wrapper(spark):
    # These inputs are crafted to break out of the brackets the parser wraps them in.
    suffixes = [
        '],"x":[1',
        '],"":[',
        '],"more":[',
        '],"closed":true}',
        '],"0":[]}}',
        "]}}",
        ",[]",
    ]
    rows = [
        (prefix + suffix,)
        for prefix in ('[{"id":"a","amount":1}]', '{"id":1}')
        for suffix in suffixes
    ]
    text_col = F.col("text")
    parsed_cols = (
        parse_records(text_col, FIELDS),
        parse_object(text_col, {"id": "string"}),
        parse_fields(text_col),
    )
    actual = (
        create_local_dataframe(spark, rows, "text string")
        .select(*map(F.isnull, parsed_cols))
        .collect()
    )
    assert set(actual) == {(True, True, True)}


@pytest.mark.parametrize("neighbour", ['{"amount":"NaN"}', '{"amount":[1]}', "7"])
def test_schema_mismatch_does_not_affect_other_records(spark, neighbour):
    amounts = [
        "1e999",
        "-1e-999",
        "0.1",
        "12345678901234567890123456789012345678901",
        "3",
        "1.10",
    ]
    records_json = ",".join(f'{{"id":"a","amount":{amount}}}' for amount in amounts)
    baseline_rows, rows_with_mismatch = (
        records_of(create_local_dataframe(spark, [(text,)], "text string")).collect()
        for text in (f"[{records_json}]", f"[{records_json},{neighbour}]")
    )
    assert (
        baseline_rows
        == rows_with_mismatch[:-1]
        == [("a", float(amount)) for amount in amounts]
    )
    assert rows_with_mismatch[-1] == (None, None)


def test_parses_array_with_duplicate_key_and_schema_mismatch(spark):
    payload = '[{"id":"a","amount":1,"amount":1},{"id":"b","amount":"NaN"}]'
    assert records_of(
        create_local_dataframe(spark, [(payload,)], "text string")
    ).collect() == [
        ("a", 1),
        ("b", None),
    ]


def test_payload_exceeding_variant_size_limit_keeps_valid_records(spark):
    record_json = json.dumps({"id": "a", "amount": 1, "note": "x" * 10_000})
    repeated_records_col = F.repeat(F.lit(f"{record_json},"), F.col("id").cast("int"))
    payload_col = F.concat(
        F.lit("["), repeated_records_col, F.lit('{"id":"b","amount":"NaN"}]')
    ).alias("text")
    records_df = records_of(
        spark.range(14_000, 14_001, numPartitions=1).select(payload_col)
    )
    assert records_df.agg(F.count("*"), F.sum("amount")).first() == (14_001, 14_000)
