"""DuckDB SQL equivalents of the deterministic heart queries."""

_FEATURES = (
    "age sex cp trestbps chol fbs restecg thalach exang oldpeak slope ca thal".split()
)

_UNPIVOTED_FEATURES = " UNION ALL ".join(
    f"SELECT exam_id, target, '{name}' AS feature, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x"
    " FROM heart_records"
    for name in _FEATURES
)

_VALID_FEATURE_VALUES = f"""
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) AS place, count(*) OVER (PARTITION BY feature) AS n
    FROM (SELECT * FROM ({_UNPIVOTED_FEATURES}) WHERE target IN (0, 1) QUALIFY count(x) OVER (PARTITION BY exam_id) = 13)
"""

_SKEWNESS = "CASE WHEN min(x) < max(x) THEN avg(pow(x - mean, 3)) / pow(avg(pow(x - mean, 2)), 1.5) END"

NULL_PROFILE = """
    SELECT column_name, null_count, 100.0 * null_count / (SELECT count(*) FROM heart_records) AS null_percent
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM heart_records)
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    WHERE null_count > 0
"""

DISTRIBUTION_PROFILE = f"""
    SELECT feature, count(x) AS value_count, min(x) AS minimum, {_SKEWNESS} AS skewness,
           min(min(x)) OVER () AS overall_minimum
    FROM (SELECT *, avg(x) OVER (PARTITION BY feature) AS mean FROM ({_UNPIVOTED_FEATURES}))
    GROUP BY feature
"""

_FEATURE_COLUMNS = ", ".join(
    f"max(scaled) FILTER (feature = '{name}') AS {name}" for name in _FEATURES
)
PREPARED_FEATURES = f"""
    WITH cells AS (
        SELECT *, avg(x) OVER (PARTITION BY feature) AS mean FROM ({_VALID_FEATURE_VALUES})
    ), shapes AS (
        SELECT feature, {_SKEWNESS} AS skew,
               max(x) FILTER (place = ceil(n / 100)) AS lo, max(x) FILTER (place = ceil(99 * n / 100)) AS hi
        FROM cells GROUP BY feature
    ), treated AS (
        SELECT exam_id, target, feature,
               CASE WHEN skew > 1 AND lo > -1 THEN ln(least(greatest(x, lo), hi) + 1)
                    WHEN skew < -1 AND hi < 700 THEN exp(least(greatest(x, lo), hi)) ELSE x END AS y
        FROM cells JOIN shapes USING (feature)
    ), rescaled AS (
        SELECT *, coalesce((y - min(y) OVER whole) / nullif(max(y) OVER whole - min(y) OVER whole, 0), 0.5) AS scaled
        FROM treated WINDOW whole AS (PARTITION BY feature)
    )
    SELECT exam_id, target,
           (target <> (SELECT target FROM cells GROUP BY target ORDER BY count(*) DESC, target LIMIT 1))::INT AS label,
           {_FEATURE_COLUMNS}
    FROM rescaled GROUP BY exam_id, target
"""

CHI_SQUARE_RANKING = f"""
    WITH cells AS ({_VALID_FEATURE_VALUES}), cuts AS (
        SELECT DISTINCT feature, x AS cut FROM cells WHERE place IN (ceil(n / 4), ceil(n / 2), ceil(3 * n / 4))
    ), categorized AS (
        SELECT feature, target,
               CASE WHEN feature IN ('age', 'trestbps', 'chol', 'thalach', 'oldpeak')
                    THEN (SELECT count(*) FROM cuts WHERE cuts.feature = cells.feature AND cut <= x)
                    ELSE x END AS category
        FROM cells
    ), expected AS (
        SELECT feature, category, target, in_category * in_target / (SELECT max(n) FROM cells) AS e
        FROM (SELECT feature, category, count(*) AS in_category FROM categorized GROUP BY ALL)
        JOIN (SELECT feature, target, count(*) AS in_target FROM categorized GROUP BY ALL) USING (feature)
    ), tested AS (
        SELECT feature, sum(pow(coalesce(o, 0) - e, 2) / e) AS statistic,
               ((count(DISTINCT category) - 1) * (count(DISTINCT target) - 1))::INT AS degrees_of_freedom
        FROM expected
        LEFT JOIN (SELECT feature, category, target, count(*) AS o FROM categorized GROUP BY ALL)
            USING (feature, category, target)
        GROUP BY feature
    )
    SELECT *, row_number() OVER (ORDER BY round(statistic, 6) DESC, feature)::INT AS position FROM tested
"""
