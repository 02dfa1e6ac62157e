"""Parse incoming product documents, each a JSON object holding one version of a product.

Versions may arrive more than once and out of order. A product's latest version is the one with
the greatest (modified_at, update_id). Documents that are not JSON objects are never applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from pantrylens.catalogue import KEY, NUTRIENT_SUFFIX
from pantrylens.functions.numbers import amount, mark_assembled, has_numeric_value
from pantrylens.functions.sql import quoted, select_columns, with_column_no_pushdown
from pantrylens.functions.strict_json import get_json_type, parse_fields, parse_object
from pantrylens.operators.cleaning import (
    Rules,
    cast_numeric,
    clean_vectors,
    build_repaired_vector,
)
from pantrylens.operators.merging import shuffle_join, newest_per_key

VERSION_ORDER = ("modified_at", "update_id")
VERSION_COLUMNS = ("update_id", KEY, "modified_at", "received_at")


def infer_fields(versions: DataFrame) -> DataFrame:
    """Return one row (field, n_docs, kind, is_nutrient) per top-level field in any version.

    `n_docs` counts the versions in which the field is not null. `kind` is the JSON type of those
    values, 'mixed' if there are several types, or 'null' if there are no values.
    """
    field_types = F.transform_values(
        parse_fields(F.col("doc")), lambda _, value: get_json_type(value)
    )
    type_counts = (
        versions.select("update_id", field_types.alias("fields"))
        .dropDuplicates(["update_id"])
        .select(F.explode("fields").alias("field", "kind"))
        .groupBy("field", "kind")
        .count()
    )
    non_null_type = F.nullif("kind", F.lit("null"))
    inferred_type = F.when(F.count(non_null_type) > 1, "mixed").otherwise(
        F.coalesce(F.max(non_null_type), F.lit("null"))
    )
    return type_counts.groupBy("field").agg(
        F.sum(F.when(non_null_type.isNull(), 0).otherwise(F.col("count"))).alias(
            "n_docs"
        ),
        inferred_type.alias("kind"),
        F.col("field").endswith(NUTRIENT_SUFFIX).alias("is_nutrient"),
    )


def extract_latest_nutrients(versions: DataFrame) -> DataFrame:
    """Return one row (_id, feature, amount) per nutrient in each product's latest parsable version.

    Nutrients are detected by suffix, so those not yet in any schema are included.
    """
    nutrients = F.map_filter(
        parse_fields(F.col("doc")), lambda name, _: name.endswith(NUTRIENT_SUFFIX)
    )
    amounts = F.transform_values(nutrients, lambda _, value: amount(value))
    parsed = with_column_no_pushdown(versions, "amounts", amounts).filter(
        "amounts IS NOT NULL"
    )
    latest = newest_per_key(
        parsed.select(KEY, *VERSION_ORDER, "amounts"), [KEY], VERSION_ORDER
    )
    exploded = latest.select(KEY, F.explode("amounts").alias("feature", "amount"))
    return exploded.filter("amount IS NOT NULL")


def decode_versions(
    versions: DataFrame, rules: Rules, inputs: Sequence[str]
) -> DataFrame:
    """Parse each version into a `features` array holding the cleaned values of `inputs`.

    `features` is null if the version is `malformed` or has no value for any nutrient in `rules`.
    `doc` is retained only for malformed versions.
    """
    parsed = _extract_nutrient_text(versions, rules)
    vector = F.when(
        has_numeric_value(parsed, list(rules)),
        build_repaired_vector(parsed, rules, inputs),
    )
    return parsed.select(
        *VERSION_COLUMNS, mark_assembled(vector, inputs), "malformed", "doc"
    )


def decode_usable_versions(
    versions: DataFrame, rules: Rules, inputs: Sequence[str]
) -> DataFrame:
    """Compute `features` as in `decode_versions`, keeping only versions where it is not null."""
    return clean_vectors(
        _extract_nutrient_text(versions, rules), inputs, VERSION_COLUMNS, rules
    )


def flag_malformed_versions(versions: DataFrame) -> DataFrame:
    """Add a `malformed` column that is true where `doc` is not a well-formed JSON object."""
    return with_column_no_pushdown(
        versions, "malformed", parse_object(F.col("doc"), {}).isNull()
    )


def filter_malformed_versions(flagged_versions: DataFrame) -> DataFrame:
    """Return the malformed versions with their `doc` and a `reason` ('no_doc' or 'not_object')."""
    reason = F.when(F.col("doc").isNull(), "no_doc").otherwise("not_object")
    return flagged_versions.filter("malformed").select(
        *VERSION_COLUMNS, reason.alias("reason"), "doc"
    )


def prepare_for_updates(collection: DataFrame) -> DataFrame:
    """Widen numeric nutrient columns to double and add the version columns if they are missing."""
    numeric_columns = [
        field.name
        for field in collection.schema
        if field.name.endswith(NUTRIENT_SUFFIX)
        and isinstance(field.dataType, NumericType)
    ]
    widened = (
        cast_numeric(collection, numeric_columns) if numeric_columns else collection
    )
    if "update_id" in collection.columns:
        return widened
    return widened.select(
        "*",
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("bigint").alias("update_id"),
    )


def select_newer_versions(
    collection: DataFrame, flagged_versions: DataFrame
) -> DataFrame:
    """Return each product's latest well-formed version, unless it or a newer one is stored."""
    valid_versions = flagged_versions.filter("NOT malformed").select(
        KEY, *VERSION_ORDER, "doc"
    )
    latest = newest_per_key(valid_versions, [KEY], VERSION_ORDER)
    if "update_id" not in collection.columns:
        return latest
    stored_versions = collection.filter("update_id IS NOT NULL").select(
        KEY, F.struct(*VERSION_ORDER).alias("stored")
    )
    is_newer = F.col("stored").isNull() | (F.struct(*VERSION_ORDER) > F.col("stored"))
    return (
        shuffle_join(latest, stored_versions, KEY, "left")
        .filter(is_newer)
        .drop("stored")
    )


def to_product_rows(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Convert `select_newer_versions` output to the schema of a target prepared for updates.

    Columns missing from a document become null, and fields not in the schema are ignored.
    """
    data_fields = [
        field for field in target.schema if field.name not in (KEY, *VERSION_ORDER)
    ]
    field_types = {
        field.name: "variant" if _is_string_only_column(field) else "string"
        for field in data_fields
    }
    parsed = updates.select(
        KEY, *VERSION_ORDER, parse_object(F.col("doc"), field_types).alias("fields")
    )
    casts = [
        f"{_build_cast_sql(field)} AS {quoted(field.name)}" for field in data_fields
    ]
    return select_columns(
        parsed.selectExpr(KEY, *VERSION_ORDER, *casts), target.columns
    )


def _extract_nutrient_text(versions: DataFrame, rules: Rules) -> DataFrame:
    """Extract the nutrients in `rules` as strings. Flag `malformed` rows and keep their `doc`."""
    fields = parse_object(F.col("doc"), dict.fromkeys(rules, "string"))
    is_malformed = F.col("fields").isNull()
    return with_column_no_pushdown(versions, "fields", fields).select(
        *VERSION_COLUMNS,
        is_malformed.alias("malformed"),
        F.when(is_malformed, F.col("doc")).alias("doc"),
        "fields.*",
    )


def _is_string_only_column(field: StructField) -> bool:
    """Check whether a column accepts only JSON strings. String nutrients also accept numbers."""
    return isinstance(field.dataType, StringType) and not field.name.endswith(
        NUTRIENT_SUFFIX
    )


def _build_cast_sql(field: StructField) -> str:
    value_sql = f"fields.{quoted(field.name)}"
    if _is_string_only_column(field):
        return f"if(schema_of_variant({value_sql}) = 'STRING', CAST({value_sql} AS STRING), NULL)"
    sql_type = field.dataType.simpleString()
    if field.dataType.typeName() in ("array", "map", "struct"):
        return f"try_cast(try_parse_json({value_sql}) AS {sql_type})"
    return f"try_cast({value_sql} AS {sql_type})"
