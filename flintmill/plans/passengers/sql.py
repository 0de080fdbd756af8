"""DuckDB SQL equivalents of the deterministic passenger queries."""

_PASSENGERS_WITH_TITLES = r"""
    SELECT *, CASE WHEN written IN ('Mlle', 'Mme', 'Ms') THEN 'Miss'
                   WHEN written IN ('Dr', 'Major', 'Capt', 'Sir', 'Don') THEN 'Mr'
                   WHEN written IN ('Lady', 'Countess') THEN 'Mrs'
                   WHEN written IN ('Jonkheer', 'Col', 'Rev') THEN 'Other' ELSE written END AS title
    FROM (SELECT *, regexp_extract(name, '([A-Za-z]+)\.', 1) AS written FROM passengers)
"""

DERIVED_FEATURES = f"""
    SELECT passenger_id, survived, pclass, sex, title,
           coalesce(age, CASE title WHEN 'Miss' THEN 22 WHEN 'Other' THEN 45 WHEN 'Master' THEN 6
                                    WHEN 'Mr' THEN 32 WHEN 'Mrs' THEN 33 END) AS age,
           sibsp, parch, fare, coalesce(embarked, 'S') AS embarked, sibsp + parch AS family_size,
           CASE WHEN sibsp + parch = 0 THEN 1 ELSE 0 END AS alone
    FROM ({_PASSENGERS_WITH_TITLES})
"""

TITLE_AGES = f"""
    SELECT title, count(*) AS passengers, count(*) - count(age) AS missing_ages,
           avg(age) FILTER (isfinite(age)) AS mean_age
    FROM ({_PASSENGERS_WITH_TITLES}) GROUP BY title
"""

SURVIVAL_COUNTS = """
    SELECT 'sex' AS breakdown, sex, NULL::INT AS pclass, NULL::INT AS survived, count(*) AS passengers
    FROM passengers GROUP BY sex
    UNION ALL SELECT 'survived', NULL, NULL, survived, count(*) FROM passengers GROUP BY survived
    UNION ALL SELECT 'sex_survived', sex, NULL, survived, count(*) FROM passengers GROUP BY sex, survived
    UNION ALL SELECT 'pclass_survived', NULL, pclass, survived, count(*) FROM passengers GROUP BY pclass, survived
"""

SUMMARY_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
               min(x) AS minimum, max(x) AS maximum
        FROM (SELECT {column}::DOUBLE AS x FROM passengers) WHERE isfinite(x)"""
    for column in ("survived", "pclass", "age", "sibsp", "parch", "fare")
)

NULL_PROFILE = """
    SELECT column_name, null_count, 100.0 * null_count / (SELECT count(*) FROM passengers) AS null_percent
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM passengers)
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    WHERE null_count > 0
"""

ROWS_WITHOUT_RULE_MATCH = """
    SELECT passenger_id, survived, sex, age, sibsp, fare FROM passengers
    WHERE sex IS DISTINCT FROM 'female' AND sibsp <= 3 AND age >= 6 AND NOT isnan(age) AND fare < 200
"""

BASELINE_METRICS = """
    WITH scored AS (
        SELECT survived AS label, coalesce(sex = 'female', false)::INT AS prediction
        FROM passengers WHERE survived IN (0, 1)
    ), per_label AS (
        SELECT label, count(*) AS actual, count_if(label = prediction) AS hits,
               (SELECT count(*) FROM scored other WHERE other.prediction = scored.label) AS predicted
        FROM scored GROUP BY label
    ), figures AS (
        SELECT sum(hits) / sum(actual) AS accuracy, 1 - sum(hits) / sum(actual) AS test_error,
               sum(actual * 2 * hits / (actual + predicted)) / sum(actual) AS weighted_f1
        FROM per_label
    )
    SELECT * FROM (SELECT label, prediction, count(*) AS passengers FROM scored GROUP BY ALL), figures
"""

ROC_AUC_SCORES = """
    WITH scores AS (
        SELECT 'fare' AS scorer, survived, CASE WHEN NOT isnan(fare) THEN fare END AS score FROM passengers
        UNION ALL SELECT 'female', survived, coalesce(sex = 'female', false)::INT FROM passengers
    ), pairs AS (
        SELECT scorer, avg(CASE WHEN p.score > n.score THEN 1 WHEN p.score = n.score THEN 0.5
                                WHEN p.score < n.score THEN 0 END) AS auc
        FROM scores p JOIN scores n USING (scorer) WHERE p.survived = 1 AND n.survived = 0 GROUP BY scorer
    )
    SELECT scorer, count(score) FILTER (survived = 1) AS positives, count(score) FILTER (survived = 0) AS negatives, auc
    FROM scores LEFT JOIN pairs USING (scorer) GROUP BY scorer, auc
"""
