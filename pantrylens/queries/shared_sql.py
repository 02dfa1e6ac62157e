"""Common table expressions (CTEs) shared by the DuckDB queries.

They compute the same results as the Spark code independently, using long-format rows and simple
sorts. They are not designed to scale.
"""

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
DECIMAL_PATTERN = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
NUMERIC_PATTERN = (
    f"{WHITESPACE_PATTERN}*([+-]?({DECIMAL_PATTERN}|Infinity)|NaN){WHITESPACE_PATTERN}*"
)
JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

# raw_cells(_id, feature, is_null, value): the raw catalogue's nutrients, unpivoted to long format.
RAW_CELLS = """
raw_cells AS (
    SELECT _id, feature, cell IS NULL AS is_null, TRY_CAST(cell AS DOUBLE) AS value
    FROM (SELECT _id, CAST(COLUMNS('_100g$') AS VARCHAR) FROM products_raw)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('_100g$')))
),
usable AS (SELECT DISTINCT _id FROM raw_cells WHERE NOT isnan(value))
"""

# filled, medians and cleaned(_id, feature, value): the cleaning stages.
CLEANED = f"""
{RAW_CELLS},
filled AS (
    SELECT _id, feature, CASE WHEN NOT isnan(value) THEN value END AS stated,
           coalesce(stated, 0) AS value
    FROM raw_cells JOIN usable USING (_id)
),
medians AS (
    SELECT feature, list_sort(list(value))[(count(*) + 1) // 2] AS median
    FROM filled GROUP BY feature
),
cleaned AS (
    SELECT _id, feature, CASE WHEN value BETWEEN 0 AND 1000 THEN value ELSE median END AS value
    FROM filled JOIN medians USING (feature)
)
"""

# cleaned_by_rules(_id, feature, value): `filled` with outliers replaced using per-nutrient rules.
CLEANED_BY_RULES = """
cleaned_by_rules AS (
    SELECT _id, feature,
           CASE WHEN value BETWEEN lower_bound AND upper_bound THEN value ELSE replacement END
               AS value
    FROM filled JOIN nutrient_rules USING (feature)
)
"""

# training(row_id, feature, value): the training table, unpivoted to long format.
TRAINING = """
training AS (
    SELECT row_id, feature, value
    FROM processed_products UNPIVOT (value FOR feature IN (COLUMNS('_100g$')))
)
"""

# scalers and centres: saved model parameters, one row per input feature and per centre coordinate.
MODELS = """
scalers AS (
    SELECT model_name, CAST(generate_subscripts(input_cols, 1) - 1 AS INTEGER) AS position,
           unnest(input_cols) AS feature, unnest(means) AS mean, unnest(stds) AS std
    FROM saved_models
),
centres AS (
    SELECT model_name, cluster, CAST(generate_subscripts(vector, 1) - 1 AS INTEGER) AS position,
           unnest(vector) AS centre
    FROM (
        SELECT model_name, CAST(generate_subscripts(centres, 1) - 1 AS INTEGER) AS cluster,
               unnest(centres) AS vector
        FROM saved_models
    )
)
"""

# export_rows(line_id, file_name, line_no, is_blank, fields): parsed export lines, without headers.
EXPORT_ROWS = rf"""
export_rows AS (
    SELECT line_id, file_name, line_no, regexp_full_match(line, '{WHITESPACE_PATTERN}*') AS is_blank,
           [nullif(regexp_replace(field, '^"([^"]*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line || chr(9), '("[^"]*"|[^\t]*)\t', 1)] AS fields
    FROM export_lines WHERE line_no <> 0
)
"""

# versions and doc_fields: the well-formed product documents and their top-level fields.
DOCUMENTS = """
versions AS (
    SELECT DISTINCT * FROM product_docs
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END
),
newest_versions AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY modified_at DESC, update_id DESC) = 1
),
doc_fields AS (
    SELECT update_id, entry.key AS field, entry.type AS json_kind, entry.value ->> '$' AS text,
           nullif(TRY_CAST(text AS DOUBLE), 'NaN'::DOUBLE) AS amount
    FROM versions, json_each(doc) AS entry
)
"""

# clean_versions(update_id, feature, value): the cleaned nutrients of the usable versions.
CLEAN_VERSIONS = f"""
{DOCUMENTS},
stated AS (
    SELECT update_id, feature, amount
    FROM doc_fields JOIN nutrient_rules ON field = feature WHERE amount IS NOT NULL
),
version_cells AS (
    SELECT update_id, unnest((SELECT list(feature) FROM nutrient_rules)) AS feature
    FROM (SELECT DISTINCT update_id FROM stated)
),
clean_versions AS (
    SELECT update_id, feature,
           CASE WHEN amount NOT BETWEEN 0 AND 1000 THEN replacement ELSE coalesce(amount, 0) END
               AS value
    FROM version_cells
    JOIN nutrient_rules USING (feature)
    LEFT JOIN stated USING (update_id, feature)
)
"""

# good_fetches and records: successful fetches with a JSON array body, and one row per element.
RECORDS = """
good_fetches AS (
    SELECT * FROM slice_payloads
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
),
records AS (
    SELECT *, CASE WHEN json_type(record, '$._id') = 'VARCHAR' THEN record ->> '$._id' END AS _id
    FROM (
        SELECT payload_id, run_id, slice_index, fetched_at, unnest(elements) AS record,
               CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS element_no
        FROM (SELECT *, json_extract(body, '$[*]') AS elements FROM good_fetches)
    )
)
"""

# posts, elements and writes: deduplicated uploads, their elements, and elements of valid uploads.
POSTS = """
posts AS (
    SELECT DISTINCT post_id, received_at,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM prediction_posts
),
elements AS (
    SELECT post_id, received_at, position,
           CASE WHEN json_type(item, '$._id') = 'VARCHAR' THEN item ->> '$._id' END AS _id,
           CASE WHEN json_type(item, '$.cluster') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(item ->> '$.cluster' AS INTEGER) END AS cluster
    FROM (
        SELECT post_id, received_at, unnest(items) AS item,
               CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position
        FROM posts
    )
),
writes AS (
    SELECT * FROM elements
    QUALIFY bool_and(_id IS NOT NULL AND cluster IS NOT NULL) OVER (PARTITION BY post_id)
)
"""


def build_labelling_ctes(
    table: str, key: str, model_name: str | None = "current"
) -> str:
    """Build CTEs that assign each key in `table`(key, feature, value) to its nearest centre.

    Uses the named saved model, or all saved models if `model_name` is None. Defines `scores`
    (z-scores), `ranked` (each centre's distance rank, as `place`) and `labelled` (nearest centre).
    """
    model_filter = f"model_name = '{model_name}'" if model_name else "true"
    return f"""
{MODELS},
scores AS (
    SELECT {key}, model_name, position, feature, value,
           CASE WHEN std = 0 THEN 0 ELSE (value - mean) / std END AS z
    FROM {table} JOIN scalers USING (feature) WHERE {model_filter}
),
ranked AS (
    SELECT {key}, model_name, cluster,
           sum((z - centre) * (z - centre) ORDER BY position) AS sq_distance,
           row_number() OVER (PARTITION BY {key}, model_name ORDER BY sq_distance, cluster) AS place
    FROM scores JOIN centres USING (model_name, position)
    GROUP BY {key}, model_name, cluster
),
labelled AS (SELECT * EXCLUDE (place) FROM ranked WHERE place = 1)
"""


def words(table: str, text_col: str) -> str:
    """Build a query that tokenizes `text_col` into one row per word."""
    return rf"""
WITH lines AS (
    SELECT unnest(
        regexp_split_to_array(regexp_replace({text_col}, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r')
    ) AS line
    FROM {table} WHERE {text_col} <> ''
)
SELECT unnest(regexp_split_to_array(line, '{WHITESPACE_PATTERN}+')) AS word FROM lines
"""
