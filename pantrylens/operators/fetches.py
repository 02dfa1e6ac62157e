"""Parse and audit logged slice fetches, whose bodies should be JSON arrays of cleaned products."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY, SLICE_COUNT
from pantrylens.functions.sql import array_of, lookup, quoted, with_column_no_pushdown
from pantrylens.functions.strict_json import parse_records, get_json_string

HTTP_OK = 200
FETCH_COLUMNS = ("payload_id", "run_id", "slice_index", "fetched_at")


def decode_fetches(fetches: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return one row per record, or one row with a null `position` for a fetch with no records.

    Each record has an `_id` and `features`, the values of `inputs` in order. If any value is not a
    JSON number, `features` is null and `bad_input` names the first invalid input. `reason` explains
    why a fetch or record cannot be scored. `body` is retained only for invalid fetches.
    """
    field_types = {KEY: "variant"} | dict.fromkeys(inputs, "double")
    is_invalid = F.col("records").isNull()
    fetch_error = F.when(F.col("http_status") == HTTP_OK, "not_array").otherwise(
        "failed_fetch"
    )
    parsed = with_column_no_pushdown(
        fetches, "records", _parse_records(field_types)
    ).withColumns(
        {
            "fault": F.when(is_invalid, fetch_error),
            "body": F.when(is_invalid, F.col("body")),
        }
    )
    passthrough_columns = [*FETCH_COLUMNS, "fault", "body"]
    records = parsed.select(
        *passthrough_columns, F.posexplode_outer("records").alias("position", "record")
    ).select(
        *passthrough_columns,
        "position",
        get_json_string(F.col("record")[KEY]).alias(KEY),
        array_of(f"record.{quoted(name)}" for name in inputs).alias("amounts"),
    )
    is_record = F.col("position").isNotNull()
    first_null_index = (
        F.array_position(F.transform("amounts", F.isnull), True).cast("int") - 1
    )
    bad_input = F.when(is_record, lookup(inputs, first_null_index, "string"))
    validated = records.withColumn("bad_input", bad_input)
    is_complete = F.col("bad_input").isNull()
    reason = (
        F.when(~is_record, F.col("fault"))
        .when(F.col(KEY).isNull(), "no_id")
        .when(~is_complete, "bad_input")
    )
    return validated.select(
        *FETCH_COLUMNS,
        "position",
        KEY,
        F.when(is_record & is_complete, F.col("amounts")).alias("features"),
        "bad_input",
        reason.alias("reason"),
        "body",
    )


def audit_deliveries(fetches: DataFrame, slices: int = SLICE_COUNT) -> DataFrame:
    """Audit each scoring run for missing slices and products that appear in multiple slices.

    Returns one row (run_id, n_fetches, n_failed, n_slices, first_missing, n_products, n_overlaps)
    per run. Response bodies are parsed once, then aggregated by product and then by run.
    """
    slice_index = F.col("slice_index")
    records = F.when(
        slice_index.between(0, slices - 1), _parse_records({KEY: "variant"})
    )
    exploded = (
        fetches.select("run_id", slice_index, records.alias("records"))
        .select(
            "run_id",
            F.when(F.col("records").isNotNull(), slice_index).alias("slice"),
            "records",
        )
        .select(
            "run_id", "slice", F.posexplode_outer("records").alias("position", "record")
        )
    )
    is_first_in_fetch = F.coalesce("position", F.lit(0)) == 0
    by_product = exploded.groupBy(
        "run_id", get_json_string(F.col("record")[KEY]).alias(KEY)
    ).agg(
        F.count_if(is_first_in_fetch).alias("n_fetches"),
        F.count_if(F.col("slice").isNull()).alias("n_failed"),
        (F.min("slice") < F.max("slice")).alias("overlaps"),
        *(
            F.bit_or(mask).alias(name)
            for name, mask in _slice_bitmask_columns(slices).items()
        ),
    )
    is_product = F.col(KEY).isNotNull()
    by_run = by_product.groupBy("run_id").agg(
        F.sum("n_fetches").alias("n_fetches"),
        F.sum("n_failed").alias("n_failed"),
        F.array(*(F.bit_or(name) for name in _slice_bitmask_columns(slices))).alias(
            "arrived"
        ),
        F.count_if(is_product).alias("n_products"),
        F.count_if(is_product & F.col("overlaps")).alias("n_overlaps"),
    )
    missing_slices = F.expr(
        f"filter(sequence(0, {slices - 1}), i -> bit_get(arrived[int(i div 64)], i % 64) = 0)"
    )
    return by_run.select(
        "run_id",
        "n_fetches",
        "n_failed",
        (slices - F.size(missing_slices)).alias("n_slices"),
        F.get(missing_slices, 0).alias("first_missing"),
        "n_products",
        "n_overlaps",
    )


def _parse_records(field_types: Mapping[str, str]) -> Column:
    """Parse `body` into records, or null if the fetch failed or the body is not a JSON array."""
    return F.when(
        F.col("http_status") == HTTP_OK, parse_records(F.col("body"), field_types)
    )


def _slice_bitmask_columns(slices: int) -> dict[str, Column]:
    """Encode the `slice` column as a bitmask, using enough 64-bit words to hold `slices` bits."""
    return {
        f"word_{word}": F.expr(
            f"if(slice div 64 = {word}, shiftleft(1L, slice % 64), 0L)"
        )
        for word in range((slices + 63) // 64)
    }
