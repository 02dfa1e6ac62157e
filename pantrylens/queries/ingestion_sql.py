"""DuckDB reference SQL for the queries in `ingestion`."""

from pantrylens.queries.shared_sql import (
    DOCUMENTS,
    EXPORT_ROWS,
    JSON_NUMBER_TYPES,
    NUMERIC_PATTERN,
    RAW_CELLS,
    words,
)

EXPORT_SCHEMA = rf"""
WITH {EXPORT_ROWS},
header AS (
    SELECT CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS position,
           unnest(names) AS column_name
    FROM (SELECT DISTINCT string_split(line, chr(9)) AS names FROM export_lines WHERE line_no = 0)
),
cells AS (
    SELECT generate_subscripts(fields, 1) - 1 AS position, unnest(fields) AS text
    FROM export_rows WHERE NOT is_blank
),
fits AS (
    SELECT position, count(*) AS n_filled,
           bool_and(regexp_full_match(text, '[+-]?\d+')) AS digits,
           bool_and(TRY_CAST(text AS INTEGER) IS NOT NULL) AS small,
           bool_and(TRY_CAST(text AS BIGINT) IS NOT NULL) AS large,
           bool_and(regexp_full_match(text, '{NUMERIC_PATTERN}')) AS numbers,
           bool_and(lower(text) IN ('true', 'false')) AS booleans,
           bool_and(regexp_full_match(text, '\d{{4}}-\d\d-\d\d')) AS days,
           bool_and(regexp_matches(text, '^\d{{4}}-\d\d-\d\d')
                    AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL) AS moments
    FROM cells WHERE text IS NOT NULL GROUP BY position
)
SELECT position, column_name, coalesce(n_filled, 0) AS n_filled,
       CASE WHEN digits AND small THEN 'int' WHEN digits AND large THEN 'bigint'
            WHEN numbers THEN 'double' WHEN booleans THEN 'boolean'
            WHEN days AND moments THEN 'date' WHEN moments THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM header LEFT JOIN fits USING (position)
"""

EXPORT_LINE_AUDIT = f"""
WITH {EXPORT_ROWS},
counted AS (
    SELECT line_id, file_name, line_no,
           CAST(CASE WHEN is_blank THEN 0 ELSE len(fields) END AS INTEGER) AS n_fields,
           CAST(CASE WHEN is_blank THEN 0 ELSE len(
               [text FOR text IN fields[89:209] IF NOT regexp_full_match(text, '{NUMERIC_PATTERN}')]
           ) END AS INTEGER) AS n_bad_numbers
    FROM export_rows
)
SELECT line_id, file_name, line_no,
       CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields < 209 THEN 'short'
            WHEN n_fields > 209 THEN 'long' WHEN n_bad_numbers > 0 THEN 'bad_number' END AS problem,
       n_fields, n_bad_numbers
FROM counted WHERE problem IS NOT NULL
"""

COLLECTION_SCHEMA = f"""
WITH {DOCUMENTS},
kinds AS (
    SELECT field, CASE WHEN json_kind IN {JSON_NUMBER_TYPES} THEN 'number'
                       WHEN json_kind = 'VARCHAR' THEN 'string'
                       ELSE nullif(lower(json_kind), 'null') END AS stated_kind
    FROM doc_fields
)
SELECT field, count(stated_kind) AS n_docs,
       CASE count(DISTINCT stated_kind) WHEN 0 THEN 'null' WHEN 1 THEN max(stated_kind)
            ELSE 'mixed' END AS kind,
       ends_with(field, '_100g') AS is_nutrient
FROM kinds GROUP BY field
"""

COLLECTION_SCAN = f"""
WITH {DOCUMENTS}
SELECT _id, field AS feature, amount
FROM newest_versions JOIN doc_fields USING (update_id)
WHERE ends_with(field, '_100g') AND amount IS NOT NULL
"""

APPLY_PRODUCT_UPDATES = f"""
WITH {RAW_CELLS}, {DOCUMENTS}
SELECT _id, update_id,
       max(text) FILTER (field = 'product_name' AND json_kind = 'VARCHAR') AS product_name,
       max(text) FILTER (field = 'brands' AND json_kind = 'VARCHAR') AS brands,
       max(amount) FILTER (field = 'fat_100g') AS fat_100g,
       CAST(count(amount) FILTER (field IN (SELECT feature FROM raw_cells)) AS INTEGER)
           AS n_nutrients
FROM newest_versions LEFT JOIN doc_fields USING (update_id)
GROUP BY _id, update_id
UNION ALL
SELECT _id, NULL, product_name, brands, CASE WHEN NOT isnan(fat_100g) THEN fat_100g END,
       CAST(count(*) FILTER (NOT isnan(value)) AS INTEGER)
FROM products_raw JOIN raw_cells USING (_id) ANTI JOIN newest_versions USING (_id)
GROUP BY _id, product_name, brands, fat_100g
"""

TOKENIZE_TEXTS = words("text_files", "content")

WORD_COUNT = f"SELECT word, count(*) AS count FROM ({TOKENIZE_TEXTS}) GROUP BY word"
