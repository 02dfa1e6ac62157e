"""DuckDB reference SQL for the queries in `deliveries`."""

from pantrylens.queries.shared_sql import JSON_NUMBER_TYPES, POSTS, RECORDS

ASSEMBLE_FEATURES = f"""
WITH {RECORDS},
vectors AS (
    SELECT payload_id, element_no, inputs,
           [CASE WHEN json_type(record, '/' || name) IN {JSON_NUMBER_TYPES}
                 THEN CAST(json_extract(record, '/' || name) AS DOUBLE) END
            FOR name IN inputs] AS amounts
    FROM (
        SELECT *, (SELECT input_cols FROM saved_models WHERE model_name = 'compact') AS inputs
        FROM records
    )
)
SELECT payload_id, element_no AS position,
       CASE WHEN list_count(amounts) = len(inputs) THEN amounts END AS features,
       inputs[list_position([amount IS NULL FOR amount IN amounts], true)] AS bad_input
FROM vectors
"""

SLICE_DELIVERY_AUDIT = f"""
WITH {RECORDS},
runs AS (
    SELECT run_id, count(*) AS n_fetches, count(*) FILTER (NOT is_good) AS n_failed,
           coalesce(list(DISTINCT slice_index) FILTER (is_good), []) AS arrived
    FROM (
        SELECT run_id, slice_index,
               slice_index BETWEEN 0 AND 29 AND payload_id IN (SELECT payload_id FROM good_fetches)
                   AS is_good
        FROM slice_payloads
    )
    GROUP BY run_id
),
products AS (
    SELECT run_id, _id, count(DISTINCT slice_index) AS slices
    FROM records WHERE _id IS NOT NULL AND slice_index BETWEEN 0 AND 29 GROUP BY run_id, _id
)
SELECT run_id, n_fetches, n_failed, CAST(len(arrived) AS INTEGER) AS n_slices,
       CAST([i FOR i IN range(30) IF NOT list_contains(arrived, i)][1] AS INTEGER) AS first_missing,
       count(_id) AS n_products, count(*) FILTER (slices > 1) AS n_overlaps
FROM runs LEFT JOIN products USING (run_id)
GROUP BY run_id, n_fetches, n_failed, arrived
"""

POSTED_PREDICTIONS = f"WITH {POSTS} SELECT post_id, position, _id, cluster FROM writes"

STORE_POSTED_PREDICTIONS = f"""
WITH {POSTS}
SELECT _id, last(cluster ORDER BY received_at, post_id, position) AS cluster
FROM writes GROUP BY _id
UNION ALL
SELECT _id, cluster FROM products_clusters ANTI JOIN writes USING (_id)
"""

PREDICTION_POST_AUDIT = f"""
WITH {POSTS},
faults AS (
    SELECT post_id, count(*) AS bad, min(position) AS first_bad
    FROM elements WHERE _id IS NULL OR cluster IS NULL GROUP BY post_id
)
SELECT post_id,
       CASE WHEN items IS NULL THEN 'not_array' WHEN bad > 0 THEN 'bad_element'
            ELSE 'accepted' END AS status,
       CAST(len(items) AS INTEGER) AS n_elements,
       CAST(CASE WHEN items IS NOT NULL THEN coalesce(bad, 0) END AS INTEGER) AS n_bad, first_bad
FROM posts LEFT JOIN faults USING (post_id)
"""

UPSERT_CHANGE_LOG = f"""
WITH {POSTS}
SELECT post_id, position, _id,
       coalesce(
           lag(writes.cluster) OVER (PARTITION BY _id ORDER BY received_at, post_id, position),
           products_clusters.cluster
       ) AS old_cluster,
       writes.cluster AS new_cluster,
       CASE WHEN old_cluster IS NULL THEN 'insert' WHEN old_cluster <> new_cluster THEN 'update'
            ELSE 'unchanged' END AS action
FROM writes LEFT JOIN products_clusters USING (_id)
"""

EXPORT_LABEL_PAYLOADS = """
SELECT payload_no, CAST(count(*) AS INTEGER) AS n_labels,
       CAST(to_json(list({'_id': _id, 'cluster': cluster} ORDER BY _id)) AS VARCHAR) AS body
FROM (SELECT *, (row_number() OVER (ORDER BY _id) - 1) // 1000 AS payload_no FROM products_clusters)
GROUP BY payload_no
"""
