"""DuckDB statements for the queries in `labels`."""

from pantrylens.queries.shared_sql import (
    CLEANED,
    JSON_NUMBER_TYPES,
    POSTS,
    RAW_CELLS,
    RECORDS,
    TRAINING,
    WHITESPACE_PATTERN,
    build_labelling_ctes,
)

# fetched_store(_id, cluster, payload_id): the label store after scoring all valid records.
FETCHED_STORE = f"""
{RECORDS},
inputs AS (SELECT unnest(input_cols) AS feature FROM saved_models WHERE model_name = 'current'),
record_cells AS (
    SELECT payload_id, element_no, entry.key AS feature, TRY_CAST(entry.value AS DOUBLE) AS value
    FROM records, json_each(record) AS entry
    WHERE _id IS NOT NULL AND entry.type IN {JSON_NUMBER_TYPES} AND entry.key IN (FROM inputs)
    QUALIFY count(*) OVER (PARTITION BY payload_id, element_no) = (SELECT count(*) FROM inputs)
),
{build_labelling_ctes("record_cells", "payload_id, element_no")},
winners AS (
    SELECT DISTINCT ON (_id) _id, cluster, payload_id
    FROM labelled JOIN records USING (payload_id, element_no)
    ORDER BY fetched_at DESC, payload_id DESC, element_no DESC
),
fetched_store AS (
    FROM winners
    UNION ALL
    SELECT _id, cluster, NULL FROM products_clusters ANTI JOIN winners USING (_id)
)
"""

PREDICT_TRAINING_FILES = f"""
WITH {TRAINING}, {build_labelling_ctes("training", "row_id")}
SELECT processed_products.*, cluster FROM processed_products JOIN labelled USING (row_id)
"""

SCORE_SLICES_AND_UPSERT = f"WITH {FETCHED_STORE} SELECT _id, cluster FROM fetched_store"

UPSERT_LABELS_TO_COLLECTION = f"""
WITH {FETCHED_STORE}, {POSTS},
offered AS (
    SELECT _id, cluster, 'post' AS source, received_at AS offered_at, post_id AS delivery, position
    FROM writes
    UNION ALL
    SELECT _id, cluster, 'slice', fetched_at, payload_id, element_no
    FROM labelled JOIN records USING (payload_id, element_no)
),
latest AS (
    SELECT DISTINCT ON (_id) _id, cluster, source FROM offered
    ORDER BY offered_at DESC, source = 'post' DESC, delivery DESC, position DESC
)
FROM latest
UNION ALL
SELECT _id, cluster, NULL FROM products_clusters ANTI JOIN latest USING (_id)
"""

REFRESH_CATALOGUE_LABELS = f"""
WITH {CLEANED}, {build_labelling_ctes("cleaned", "_id")}
SELECT _id, coalesce(labelled.cluster, stored.cluster) AS cluster,
       stored.cluster AS previous_cluster
FROM labelled FULL JOIN products_clusters AS stored USING (_id)
"""

SCORE_MART_SLICES = f"SELECT _id, cluster FROM ({REFRESH_CATALOGUE_LABELS})"

SCORE_UNLABELLED_PRODUCTS = f"""
SELECT _id, coalesce(previous_cluster, cluster) AS cluster, previous_cluster IS NULL AS is_new
FROM ({REFRESH_CATALOGUE_LABELS})
"""

LABEL_COVERAGE_AUDIT = f"""
WITH {RAW_CELLS},
products AS (SELECT _id, _id IN (FROM usable) AS is_usable FROM products_raw)
SELECT _id,
       CASE WHEN is_usable IS NULL THEN 'orphan'
            WHEN NOT is_usable AND cluster IS NOT NULL THEN 'empty_labelled'
            WHEN is_usable AND cluster IS NULL THEN 'unlabelled'
            WHEN cluster NOT BETWEEN 0 AND 4 THEN 'bad_cluster' END AS problem,
       cluster
FROM products FULL JOIN products_clusters USING (_id) WHERE problem IS NOT NULL
"""

BRAND_CLUSTER_MIX = """
SELECT coalesce(lower(trim(brands, ' ')), '') AS brand, cluster, count(*) AS n_products,
       n_products / sum(n_products) OVER (PARTITION BY brand) AS share,
       share / (sum(n_products) OVER (PARTITION BY cluster) / sum(n_products) OVER ()) AS lift
FROM products_raw JOIN products_clusters USING (_id) GROUP BY brand, cluster
"""

CLUSTER_CATEGORY_PURITY = """
WITH counts AS (
    SELECT cluster, main_category, count(*) AS n, n / sum(n) OVER (PARTITION BY cluster) AS p
    FROM products_raw JOIN products_clusters USING (_id)
    WHERE main_category IS NOT NULL GROUP BY cluster, main_category
)
SELECT cluster, CAST(sum(n) AS BIGINT) AS n_products, count(*) AS n_categories,
       first(main_category ORDER BY n DESC, main_category) AS top_category,
       max(p) AS purity, abs(sum(p * log2(p))) AS entropy
FROM counts GROUP BY cluster
"""

BARCODE_LABEL_CONFLICTS = """
SELECT code, CAST(sum(n) AS BIGINT) AS n_products, count(*) AS n_clusters,
       first(cluster ORDER BY n DESC, cluster) AS top_cluster, max(n) / sum(n) AS agreement
FROM (
    SELECT code, cluster, count(*) AS n
    FROM products_raw JOIN products_clusters USING (_id) WHERE code IS NOT NULL GROUP BY ALL
)
GROUP BY code HAVING n_clusters > 1
"""

CLUSTER_TOP_WORDS = f"""
WITH counts AS (
    SELECT cluster, word, count(*) AS count
    FROM (
        SELECT cluster, unnest(regexp_split_to_array(ingredients_text, '{WHITESPACE_PATTERN}+')) AS word
        FROM products_raw JOIN products_clusters USING (_id)
    )
    WHERE word <> '' GROUP BY cluster, word
)
SELECT cluster,
       CAST(row_number() OVER (PARTITION BY cluster ORDER BY count DESC, word) AS INTEGER) AS rank,
       word, count
FROM counts QUALIFY rank <= 20
"""
