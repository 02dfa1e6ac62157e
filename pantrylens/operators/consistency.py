"""Cross-column checks for nutrient amounts that are in range but contradict each other."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY, LOWER_BOUND, UPPER_BOUND
from pantrylens.functions.numbers import doubles_sql

# Amounts on packaging are rounded to the nearest gram, so an excess this small is ignored.
TOLERANCE_GRAMS = 1.0
TOTAL_GRAMS = 100.0


@dataclass(frozen=True)
class ConsistencyCheck:
    """The sum of `parts` must not exceed the nutrient `whole`, or 100 g if `whole` is None."""

    name: str
    parts: tuple[str, ...]
    whole: str | None = None


CONSISTENCY_CHECKS = (
    ConsistencyCheck(
        "sugars_in_carbohydrates", ("sugars_100g", "starch_100g"), "carbohydrates_100g"
    ),
    ConsistencyCheck("added_in_sugars", ("added_sugars_100g",), "sugars_100g"),
    ConsistencyCheck(
        "saturated_in_fat", ("saturated_fat_100g", "trans_fat_100g"), "fat_100g"
    ),
    ConsistencyCheck("sodium_in_salt", ("sodium_100g",), "salt_100g"),
    ConsistencyCheck(
        "all_in_100_grams",
        ("fat_100g", "carbohydrates_100g", "proteins_100g", "salt_100g"),
    ),
)


def find_consistency_violations(
    raw_df: DataFrame,
    checks: Sequence[ConsistencyCheck] = CONSISTENCY_CHECKS,
    tolerance: float = TOLERANCE_GRAMS,
    key: str = KEY,
) -> DataFrame:
    """Return one row (key, check_name, parts, whole) per product and failed check.

    Out-of-range amounts are treated as missing, since the outlier audit reports them. A check is
    skipped for products whose `whole` nutrient is missing.
    """

    def get_valid_amount(name: str) -> Column:
        value = F.expr(doubles_sql(raw_df, [name])[name])
        return F.when(value.between(LOWER_BOUND, UPPER_BOUND), value)

    def build_check_struct(check: ConsistencyCheck) -> Column:
        parts_sum = sum(
            F.coalesce(get_valid_amount(name), F.lit(0.0)) for name in check.parts
        )
        whole = get_valid_amount(check.whole) if check.whole else F.lit(TOTAL_GRAMS)
        return F.struct(
            F.lit(check.name).alias("check_name"),
            parts_sum.alias("parts"),
            whole.alias("whole"),
        )

    comparisons = raw_df.select(
        key, F.inline(F.array(*map(build_check_struct, checks)))
    )
    return comparisons.filter(F.col("parts") > F.col("whole") + tolerance)
