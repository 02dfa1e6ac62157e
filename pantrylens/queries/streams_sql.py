"""DuckDB statements for the final results of the queries in `streams`."""

from pantrylens.queries.labels_sql import FETCHED_STORE
from pantrylens.queries.shared_sql import (
    CLEAN_VERSIONS,
    EXPORT_ROWS,
    POSTS,
    build_labelling_ctes,
    words,
)

STREAM_INGEST_EXPORTS = f"""
WITH {EXPORT_ROWS},
counted AS (
    SELECT file_name,
           len([text FOR text IN fields[89:209] IF NOT isnan(TRY_CAST(text AS DOUBLE))]) AS amounts
    FROM export_rows WHERE NOT is_blank
)
SELECT file_name, count(*) AS n_documents, count(*) FILTER (amounts > 0) AS n_with_nutrients,
       CAST(sum(amounts) AS BIGINT) AS n_values
FROM counted GROUP BY file_name
"""

STREAM_SCORE_SLICES = (
    f"WITH {FETCHED_STORE} SELECT _id, cluster, payload_id FROM fetched_store"
)

STREAM_STORE_PREDICTIONS = f"""
WITH {POSTS}
SELECT _id, last(cluster ORDER BY received_at, post_id, position) AS cluster,
       last(post_id ORDER BY received_at, post_id) AS post_id, count(*) AS n_writes
FROM writes GROUP BY _id
UNION ALL
SELECT _id, cluster, NULL, 0 FROM products_clusters ANTI JOIN writes USING (_id)
"""

STREAM_SCORE_UPDATES = f"""
WITH {CLEAN_VERSIONS}, {build_labelling_ctes("clean_versions", "update_id")},
winners AS (
    SELECT DISTINCT ON (_id) _id, cluster, update_id
    FROM labelled JOIN versions USING (update_id) ORDER BY modified_at DESC, update_id DESC
)
FROM winners
UNION ALL
SELECT _id, cluster, NULL FROM products_clusters ANTI JOIN winners USING (_id)
"""

STREAM_RUNNING_MOMENTS = f"""
WITH {CLEAN_VERSIONS}
SELECT feature, count(*) AS n, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std,
       min(value) AS min, max(value) AS max
FROM clean_versions GROUP BY feature
"""

STREAM_DAILY_CLUSTER_COUNTS = f"""
WITH {CLEAN_VERSIONS}, {build_labelling_ctes("clean_versions", "update_id")}
SELECT CAST(modified_at AS DATE) AS day, cluster, count(*) AS n_versions,
       count(DISTINCT _id) AS n_products,
       count(*) FILTER (received_at > modified_at + INTERVAL 24 HOURS) AS n_late
FROM labelled JOIN versions USING (update_id) GROUP BY day, cluster
"""

STREAM_WORD_COUNT = f"""
SELECT word, count(*) AS count FROM ({words("documents", "text")}) GROUP BY word
"""
