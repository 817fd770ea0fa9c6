"""DuckDB SQL for the training queries whose results don't depend on a fitted model."""

from flybyte.queries.shared_sql import KEY_SQL, LATEST

_ELIGIBLE_OBJECTS = f"""
    SELECT *, is_potentially_hazardous AS label,
           ('0x' || md5('42:' || asteroid_id)[:8])::BIGINT / pow(2, 32) AS draw
    FROM ({LATEST}) WHERE first_observation_date <= '2025-06-22'"""

TRAINING_SPLIT = f"""
    SELECT {KEY_SQL}, first_observation_date, label,
           CASE WHEN draw < 0.6 THEN 'train' WHEN draw < 0.8 THEN 'validation' ELSE 'test' END AS split
    FROM ({_ELIGIBLE_OBJECTS})"""

CLASS_WEIGHT = f"""
    SELECT count(*) FILTER (label = 0) AS n_negative, count(*) FILTER (label = 1) AS n_positive,
           n_negative / n_positive AS class_ratio, sqrt(class_ratio) AS class_weight
    FROM ({_ELIGIBLE_OBJECTS})"""
