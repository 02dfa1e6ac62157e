"""DuckDB statements for the queries in `training` that do not fit cluster centres."""

from pantrylens.catalogue import NUTRIENTS
from pantrylens.queries.shared_sql import MODELS, TRAINING

STANDARDIZE_FEATURES = f"""
WITH {TRAINING},
moments AS (
    SELECT feature, list_position({list(NUTRIENTS)}, feature) AS place, avg(value) AS mean,
           CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS std
    FROM training GROUP BY feature
)
SELECT row_id, list(coalesce((value - mean) / std, 0) ORDER BY place) AS scaled_features
FROM training JOIN moments USING (feature) GROUP BY row_id
"""

MODEL_SAVE_LOAD = f"""
WITH {MODELS}
SELECT model_name, cluster, position, feature, mean, std, centre
FROM scalers JOIN centres USING (model_name, position)
"""
