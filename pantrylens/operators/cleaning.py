"""Clean raw product data into a table of valid nutrient amounts.

Cleaning casts nutrients to double, drops products with no nutrient values, fills missing values
with 0 and then replaces outliers. The order matters: the replacement medians are computed after
the fill and with outliers included, so a sparsely populated nutrient has a median of 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import (
    FIRST_NUTRIENT_POSITION,
    KEY,
    LOWER_BOUND,
    NUTRIENT_SUFFIX,
    UPPER_BOUND,
    get_nutrient_columns,
    require_columns,
)
from pantrylens.functions.numbers import (
    mark_assembled,
    to_double_array,
    doubles_sql,
    has_numeric_value,
)
from pantrylens.functions.sql import (
    array_of,
    double_literal,
    filter_wide_table,
    lookup,
    quoted,
    rewrite_columns,
    select_columns,
)
from pantrylens.operators.cells import feature_cells, explode_vector
from pantrylens.operators.medians import (
    approximate_medians,
    approximate_quantiles,
    exact_medians,
)

FILL_VALUE = 0.0


@dataclass(frozen=True)
class RepairRule:
    """Outlier rule: values below `lower` or above `upper` are replaced with `replacement`."""

    replacement: float
    lower: float = LOWER_BOUND
    upper: float = UPPER_BOUND


Rules = Mapping[str, RepairRule]


def select_by_suffix(
    table: DataFrame, suffix: str = NUTRIENT_SUFFIX, keep: Sequence[str] = (KEY,)
) -> DataFrame:
    """Select the `keep` columns, followed by the columns whose names end in `suffix`."""
    return select_columns(table, [*keep, *get_nutrient_columns(table.columns, suffix)])


def select_from_position(
    table: DataFrame, start: int = FIRST_NUTRIENT_POSITION
) -> DataFrame:
    """Select all columns from the zero-based position `start` onward."""
    if not 0 <= start < len(table.columns):
        raise ValueError(
            f"a table of {len(table.columns)} columns has none at position {start}"
        )
    return select_columns(table, table.columns[start:])


def cast_numeric(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the features to double. Non-numeric strings become null."""
    casts = doubles_sql(table, features)
    return rewrite_columns(
        table, {name: sql for name, sql in casts.items() if sql != quoted(name)}
    )


def drop_empty_rows(
    table: DataFrame, features: Sequence[str], nan_is_missing: bool = True
) -> DataFrame:
    """Drop rows in which no feature has a numeric value. Other columns are not checked."""
    return filter_wide_table(table, has_numeric_value(table, features, nan_is_missing))


def fill_missing(
    table: DataFrame, features: Sequence[str], fill_value: float = FILL_VALUE
) -> DataFrame:
    """Cast the features to double, replacing null, NaN and unparsable strings with `fill_value`."""
    fill_sql = double_literal(fill_value)
    casts = doubles_sql(table, features)
    return rewrite_columns(
        table,
        {
            name: f"coalesce(nanvl({sql}, NULL), {fill_sql})"
            for name, sql in casts.items()
        },
    )


def replace_outliers(table: DataFrame, rules: Rules) -> DataFrame:
    """Replace values outside their rule's bounds, treating missing values as 0. Keeps all rows."""
    return rewrite_columns(table, build_repair_sql(table, rules))


def build_repair_sql(table: DataFrame, rules: Rules) -> dict[str, str]:
    """Build one SQL expression per feature in `rules` that casts, fills and replaces outliers."""

    def build_expr(value_sql: str, rule: RepairRule) -> str:
        fill_value = (
            FILL_VALUE if rule.lower <= FILL_VALUE <= rule.upper else rule.replacement
        )
        lower, upper, replacement = map(
            double_literal, (rule.lower, rule.upper, rule.replacement)
        )
        # Spark sorts NaN last, so `< NaN` is true for every number but not for null or NaN.
        fallback = f"if({value_sql} < double('NaN'), {replacement}, {double_literal(fill_value)})"
        return f"if({value_sql} >= {lower} AND {value_sql} <= {upper}, {value_sql}, {fallback})"

    casts = doubles_sql(table, list(rules))
    return {name: build_expr(casts[name], rule) for name, rule in rules.items()}


def build_repaired_vector(
    table: DataFrame, rules: Rules, features: Sequence[str]
) -> Column:
    """Build an array column of the given features, each repaired as in `replace_outliers`."""
    require_columns(rules, features, "the set of rules")
    return array_of(
        build_repair_sql(table, {name: rules[name] for name in features}).values()
    )


def explode_filled_cells(
    table: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode non-empty rows into (position, value) cells and fill the missing values."""
    cells = explode_vector(
        _non_empty_amount_vectors(table, features, keep), F.col("amounts"), keep
    )
    return cells.fillna({"value": FILL_VALUE})


def nonzero_cells(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the sparse form of `explode_filled_cells` for `exact_medians`, as most cells are 0."""
    cells = explode_vector(
        _non_empty_amount_vectors(table, features), F.array_append("amounts", 0.0)
    )
    return cells.filter(f"value != 0 OR position = {len(features)}")


def _non_empty_amount_vectors(
    table: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    vectors = table.select(*keep, to_double_array(table, features).alias("amounts"))
    # array_min skips nulls and returns NaN only if the array contains no other number.
    return filter_wide_table(
        vectors, F.nanvl(F.array_min("amounts"), F.lit(None)).isNotNull()
    )


def compute_median_rules(
    table: DataFrame,
    features: Sequence[str],
    accuracy: int | None = None,
    bounds: tuple[float, float] = (LOWER_BOUND, UPPER_BOUND),
) -> dict[str, RepairRule]:
    """Compute rules that replace outliers with the filled column's median, even if out of bounds.

    Medians are exact unless a sketch `accuracy` is given, and default to 0 if no rows are usable.
    """
    if accuracy is None:
        exact_results = exact_medians(partial(nonzero_cells, table), features)
        medians = {name: median.value for name, median in exact_results.items()}
    else:
        estimates = approximate_medians(
            explode_filled_cells(table, features), features, accuracy=accuracy
        )
        medians = {row.feature: row.median for row in estimates.collect()}
    return {name: RepairRule(medians[name] or FILL_VALUE, *bounds) for name in features}


def widen_rule_bounds(
    table: DataFrame, rules: Rules, tail_percent: int = 1
) -> dict[str, RepairRule]:
    """Widen the bounds until at most about `tail_percent` of non-missing values lie in each tail.

    A single range works for grams, but not for energy in kilojoules or scores that can be negative.
    """
    features = list(rules)
    percents = (tail_percent, 100 - tail_percent)
    tail_quantiles = approximate_quantiles(
        feature_cells(table, features), features, percents
    )
    widened_rules = dict(rules)
    for row in tail_quantiles.filter("n > 0").collect():
        rule = widened_rules[row.feature]
        bounds = min(rule.lower, row.amount), max(rule.upper, row.amount)
        widened_rules[row.feature] = RepairRule(rule.replacement, *bounds)
    return widened_rules


def clean(
    table: DataFrame, rules: Rules | None = None, accuracy: int | None = None
) -> DataFrame:
    """Clean the nutrient columns and pass all other columns through unchanged.

    Without `rules`, nutrient columns are detected by suffix and the table is scanned eagerly to
    compute their medians. With `rules`, no scan runs, so the table may be a streaming DataFrame.
    """
    rules = rules or compute_median_rules(
        table, get_nutrient_columns(table.columns), accuracy
    )
    return replace_outliers(drop_empty_rows(table, list(rules)), rules)


def clean_vectors(
    table: DataFrame,
    inputs: Sequence[str],
    keep: Sequence[str] = (KEY,),
    rules: Rules | None = None,
) -> DataFrame:
    """Return the `keep` columns and cleaned `inputs` as a `features` array for scoring or training.

    Faster than `clean`, because only one step of the query plan is as wide as the table.
    """
    require_columns(table.columns, inputs, "the collection")
    rules = rules or compute_median_rules(table, get_nutrient_columns(table.columns))
    features = mark_assembled(build_repaired_vector(table, rules, inputs), inputs)
    flagged = table.select(
        *keep, features, has_numeric_value(table, list(rules)).alias("_usable")
    )
    return filter_wide_table(flagged, F.col("_usable")).drop("_usable")


def build_cell_repair_columns(rules: Rules) -> tuple[Column, Column]:
    """Build columns for a cell's outlier side ('low', 'high' or null) and its repaired value."""
    lower = lookup((rule.lower for rule in rules.values()), "position", "double")
    upper = lookup((rule.upper for rule in rules.values()), "position", "double")
    replacement = lookup(
        (rule.replacement for rule in rules.values()), "position", "double"
    )
    value = F.col("value")
    outlier_side = F.when(value < lower, "low").when(value > upper, "high")
    return outlier_side, F.when(value.between(lower, upper), value).otherwise(
        replacement
    )
