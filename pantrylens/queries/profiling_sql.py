"""DuckDB statements for the queries in `profiling`."""

from pantrylens.catalogue import NUTRIENTS
from pantrylens.queries.shared_sql import CLEANED, CLEANED_BY_RULES, RAW_CELLS, TRAINING

_NUTRIENT_NAMES = ", ".join(f"'{name}'" for name in NUTRIENTS)

TABLE_SHAPE = f"""
WITH {RAW_CELLS},
layout AS (
    SELECT column_name = '_id' OR ends_with(column_name, '_100g') AS is_selected,
           column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE products_raw)
)
SELECT 'raw' AS stage, (SELECT count(*) FROM products_raw) AS n_rows,
       count(*)::INTEGER AS n_columns, (count(*) FILTER (is_text))::INTEGER AS n_text_columns
FROM layout
UNION ALL
SELECT 'selected', (SELECT count(*) FROM products_raw), count(*)::INTEGER,
       (count(*) FILTER (is_text))::INTEGER
FROM layout WHERE is_selected
UNION ALL
SELECT 'cleaned', (SELECT count(*) FROM usable), count(*)::INTEGER, 1 FROM layout WHERE is_selected
"""

PREVIEW_PRODUCTS = """
SELECT _id, code, product_name, brands, ingredients_text, energy_kcal_100g, sugars_100g
FROM products_raw ORDER BY _id LIMIT 5
"""

NUMERIC_NUTRIENTS = (
    "SELECT _id, TRY_CAST(COLUMNS('_100g$') AS DOUBLE) FROM products_raw"
)

FILLED_NUTRIENTS = f"""
WITH {CLEANED}
SELECT * FROM (SELECT _id, feature, value FROM filled)
PIVOT (max(value) FOR feature IN ({_NUTRIENT_NAMES}))
"""

CLEAN_PRODUCTS = f"""
WITH {CLEANED}
SELECT * FROM cleaned PIVOT (max(value) FOR feature IN ({_NUTRIENT_NAMES}))
"""

CLEAN_PRODUCTS_BY_RULES = f"""
WITH {CLEANED}, {CLEANED_BY_RULES}
SELECT * FROM cleaned_by_rules PIVOT (max(value) FOR feature IN ({_NUTRIENT_NAMES}))
"""

DESCRIBE_NUTRIENTS = f"""
WITH {CLEANED},
stages AS (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
    FROM (
        SELECT 'filled' AS stage, feature, value FROM filled
        UNION ALL
        SELECT 'repaired', feature, value FROM cleaned
    )
)
SELECT stage, feature, count(*) AS n, count(*) FILTER (isinf(value)) AS n_infinite,
       avg(finite) AS mean, stddev_samp(finite) AS stddev, min(finite) AS min, max(finite) AS max
FROM stages GROUP BY stage, feature
"""

OUTLIER_AUDIT = f"""
WITH {CLEANED}
SELECT _id, feature, CASE WHEN value < 0 THEN 'low' ELSE 'high' END AS side,
       value AS old_value, median AS new_value
FROM filled JOIN medians USING (feature) WHERE value NOT BETWEEN 0 AND 1000
"""

COLUMN_MEDIANS_EXACT = f"""
WITH {CLEANED}
SELECT feature, count(*) AS n, median, count(stated) AS n_stated,
       list_sort(list(stated) FILTER (stated IS NOT NULL))[(n_stated + 1) // 2] AS stated_median
FROM filled JOIN medians USING (feature) GROUP BY feature, median
"""

NUTRIENT_QUALITY_REPORT = f"""
WITH {RAW_CELLS}
SELECT feature,
       count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (NOT is_null AND value IS NULL) AS n_unparsable,
       count(*) FILTER (isnan(value)) AS n_nan,
       count(*) FILTER (value < 0) AS n_below,
       count(*) FILTER (value > 1000 AND NOT isnan(value)) AS n_above,
       count(*) FILTER (value = 0) AS n_zero,
       count(*) FILTER (value > 0 AND value <= 1000) AS n_positive
FROM raw_cells GROUP BY feature
"""

NUTRIENT_CONSISTENCY_AUDIT = """
WITH numbers AS (SELECT _id, TRY_CAST(COLUMNS('(.*)_100g$') AS DOUBLE) AS '\\1' FROM products_raw),
stated AS (
    SELECT _id, CASE WHEN COLUMNS(* EXCLUDE _id) BETWEEN 0 AND 1000 THEN COLUMNS(* EXCLUDE _id) END
    FROM numbers
),
compared(_id, check_name, parts, whole) AS (
    SELECT _id, 'sugars_in_carbohydrates', ifnull(sugars, 0) + ifnull(starch, 0), carbohydrates
    FROM stated
    UNION ALL
    SELECT _id, 'added_in_sugars', ifnull(added_sugars, 0), sugars FROM stated
    UNION ALL
    SELECT _id, 'saturated_in_fat', ifnull(saturated_fat, 0) + ifnull(trans_fat, 0), fat FROM stated
    UNION ALL
    SELECT _id, 'sodium_in_salt', ifnull(sodium, 0), salt FROM stated
    UNION ALL
    SELECT _id, 'all_in_100_grams',
           ifnull(fat, 0) + ifnull(carbohydrates, 0) + ifnull(proteins, 0) + ifnull(salt, 0), 100
    FROM stated
)
SELECT * FROM compared WHERE parts > whole + 1
"""

BRAND_QUALITY_REPORT = f"""
WITH {RAW_CELLS},
flags AS (
    SELECT _id, count(*) FILTER (NOT isnan(value)) = 0 AS is_empty,
           bool_or(value NOT BETWEEN 0 AND 1000 AND NOT isnan(value)) AS has_outlier,
           bool_or(NOT is_null AND value IS NULL) AS has_bad_text
    FROM raw_cells GROUP BY _id
)
SELECT coalesce(lower(trim(brands, ' ')), '') AS brand, count(*) AS n_products,
       count(*) FILTER (is_empty) AS n_empty, count(*) FILTER (has_outlier) AS n_with_outlier,
       count(*) FILTER (has_bad_text) AS n_with_bad_text
FROM products_raw JOIN flags USING (_id) GROUP BY brand
"""

EMPTY_PRODUCTS = f"""
WITH {RAW_CELLS}
SELECT _id, code,
       CASE WHEN bool_or(NOT is_null AND value IS NULL) THEN 'unparsable'
            WHEN bool_or(isnan(value)) THEN 'nan' ELSE 'all_null' END AS reason
FROM products_raw ANTI JOIN usable USING (_id) JOIN raw_cells USING (_id)
GROUP BY _id, code
"""

NUTRIENT_CORRELATIONS = f"""
WITH {TRAINING},
placed AS (SELECT *, list_position([{_NUTRIENT_NAMES}], feature) AS place FROM training)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM placed AS a JOIN placed AS b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY feature_a, feature_b
"""
