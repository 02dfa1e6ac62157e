"""DuckDB reference SQL for the queries in `clusters`."""

from pantrylens.queries.shared_sql import (
    CLEANED,
    CLEANED_BY_RULES,
    MODELS,
    TRAINING,
    build_labelling_ctes,
)

_CATALOGUE = f"{CLEANED}, {build_labelling_ctes('cleaned', '_id')}"
_BY_CURRENT = f"{TRAINING}, {build_labelling_ctes('training', 'row_id')}"
_BY_ALL = f"{TRAINING}, {build_labelling_ctes('training', 'row_id', None)}"

# Defines silhouettes(model_name, row_id, cluster, neighbour_cluster, silhouette).
# Requires the CTEs from `build_labelling_ctes`.
_SILHOUETTES = """
moments AS (
    SELECT model_name, cluster AS other, position, count(*) AS size, avg(z) AS z_mean,
           var_pop(z) AS z_variance
    FROM scores JOIN labelled USING (model_name, row_id) GROUP BY ALL
),
mean_distances AS (
    SELECT model_name, row_id, other, size, sum((z - z_mean) ^ 2 + z_variance) AS distance
    FROM scores JOIN moments USING (model_name, position) GROUP BY ALL
),
sides AS (
    SELECT model_name, row_id, cluster,
           max(distance * size / (size - 1)) FILTER (other = cluster AND size > 1) AS a,
           min(distance) FILTER (other <> cluster) AS b,
           first(other ORDER BY distance, other) FILTER (other <> cluster) AS neighbour_cluster
    FROM mean_distances JOIN labelled USING (model_name, row_id) GROUP BY ALL
),
silhouettes AS (
    SELECT model_name, row_id, cluster, neighbour_cluster,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                ELSE (b - a) / greatest(a, b) END AS silhouette
    FROM sides
)
"""

CLUSTER_SIZES = f"""
WITH {_CATALOGUE}
SELECT cluster, count(_id) AS n_products, n_products / nullif(sum(n_products) OVER (), 0) AS share
FROM (SELECT DISTINCT cluster FROM centres WHERE model_name = 'current')
LEFT JOIN labelled USING (cluster)
GROUP BY cluster
"""

CLUSTER_REPRESENTATIVES = f"""
WITH {_CATALOGUE}
SELECT cluster,
       CAST(row_number() OVER (PARTITION BY cluster ORDER BY sq_distance, _id) AS INTEGER) AS rank,
       _id, product_name, sq_distance
FROM labelled JOIN products_raw USING (_id) QUALIFY rank <= 10
"""

CLUSTER_ANOMALIES = f"""
WITH {_CATALOGUE},
farthest AS (
    SELECT *, CAST(row_number() OVER (ORDER BY sq_distance DESC, _id) AS INTEGER) AS rank
    FROM labelled QUALIFY rank <= 100
)
SELECT DISTINCT ON (_id) _id, rank, cluster, sq_distance, feature AS top_feature, value AS top_value
FROM farthest JOIN scores USING (_id, model_name) JOIN centres USING (model_name, cluster, position)
ORDER BY abs(z - centre) DESC, position
"""

FEATURE_DRIFT_REPORT = f"""
WITH {CLEANED}, {MODELS},
present AS (
    SELECT feature, avg(value) AS mean, min(value) < max(value) AS varies,
           CASE WHEN varies THEN stddev_samp(value) ELSE 0 END AS std
    FROM cleaned GROUP BY feature
)
SELECT feature, present.mean, present.std,
       (present.mean - scalers.mean) / nullif(scalers.std, 0) AS mean_shift,
       present.std / nullif(scalers.std, 0) AS std_ratio,
       scalers.std = 0 AND coalesce(varies, false) AS ignored
FROM scalers LEFT JOIN present USING (feature) WHERE model_name = 'current'
"""

CLEANING_RULE_IMPACT = f"""
WITH {CLEANED}, {CLEANED_BY_RULES},
both_ways AS (
    SELECT *, false AS by_rules FROM cleaned UNION ALL SELECT *, true FROM cleaned_by_rules
),
{build_labelling_ctes("both_ways", "_id, by_rules")}
SELECT a.cluster AS present_cluster, b.cluster AS proposed_cluster, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY present_cluster) AS share
FROM labelled AS a JOIN labelled AS b USING (_id)
WHERE b.by_rules AND NOT a.by_rules
GROUP BY present_cluster, proposed_cluster
"""

STALE_LABEL_AUDIT = f"""
WITH {_CATALOGUE}
SELECT stored.cluster AS stored_cluster, labelled.cluster AS model_cluster, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY stored_cluster) AS share
FROM products_clusters AS stored JOIN labelled USING (_id)
GROUP BY stored_cluster, model_cluster
"""

ASSIGN_WITH_MARGINS = f"""
WITH {_BY_CURRENT}
SELECT row_id, labelled.cluster, labelled.sq_distance,
       ranked.cluster AS second_cluster, ranked.sq_distance AS second_sq_distance
FROM labelled JOIN ranked USING (row_id) WHERE place = 2
"""

CLUSTERING_COST = f"""
WITH {_BY_ALL}
SELECT model_name, cluster, count(row_id) AS n_rows, coalesce(sum(sq_distance), 0) AS cost,
       sum(cost) OVER (PARTITION BY model_name) AS wssse
FROM (SELECT DISTINCT model_name, cluster FROM centres)
LEFT JOIN labelled USING (model_name, cluster)
GROUP BY model_name, cluster
"""

SILHOUETTE_SCORE = f"""
WITH {_BY_ALL}, {_SILHOUETTES}
SELECT model_name, CAST(count(DISTINCT cluster) AS INTEGER) AS n_clusters,
       avg(silhouette) AS silhouette
FROM saved_models LEFT JOIN silhouettes USING (model_name) GROUP BY model_name
"""

SILHOUETTE_PER_ROW = f"""
WITH {_BY_CURRENT}, {_SILHOUETTES}
SELECT row_id, cluster, neighbour_cluster, silhouette FROM silhouettes
"""

CLUSTER_PROFILES = f"""
WITH {_BY_CURRENT}
SELECT cluster, feature, count(*) AS n_rows, avg(value) AS mean, avg(z) AS z_mean,
       row_number() OVER (PARTITION BY cluster ORDER BY abs(z_mean) DESC, position) <= 5
           AS is_marker
FROM scores JOIN labelled USING (row_id) GROUP BY cluster, feature, position
"""

MODEL_MIGRATION_MATRIX = f"""
WITH {_BY_ALL}
SELECT a.cluster AS current_cluster, b.cluster AS candidate_cluster, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY current_cluster) AS share
FROM labelled AS a JOIN labelled AS b USING (row_id)
WHERE a.model_name = 'current' AND b.model_name = 'candidate'
GROUP BY current_cluster, candidate_cluster
"""

MODEL_AGREEMENT = f"""
WITH {_BY_ALL},
sizes AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b,
           grouping(a.cluster, b.cluster) AS level, count(*) * (count(*) - 1) / 2 AS pairs
    FROM labelled AS a JOIN labelled AS b ON a.row_id = b.row_id AND a.model_name < b.model_name
    GROUP BY model_a, model_b, CUBE (a.cluster, b.cluster)
),
pairs AS (
    SELECT model_a, model_b,
           sum(pairs) FILTER (level = 0) AS in_both, sum(pairs) FILTER (level = 1) AS in_a,
           sum(pairs) FILTER (level = 2) AS in_b,
           in_a * in_b / nullif(sum(pairs) FILTER (level = 3), 0) AS expected
    FROM sizes GROUP BY model_a, model_b
)
SELECT model_a, model_b,
       coalesce((in_both - expected) / nullif((in_a + in_b) / 2 - expected, 0), 1) AS adjusted_rand
FROM pairs
"""
