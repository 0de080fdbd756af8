"""DuckDB SQL equivalents of the deterministic fund queries, using plain window functions and pairwise joins."""

_HORIZONS = ("1y", "3y", "5y", "7y", "10y")
_MEASURES = ("mean", "std_dev", "sharpe", "sortino", "beta", "alpha")
_LABELS = (
    "category",
    "category_code",
    "fund_house",
    "risk",
    "risk_grade",
    "return_grade",
)


def _zero_if_missing(expression: str) -> str:
    return (
        f"(CASE WHEN isnan({expression}) THEN 0 ELSE coalesce({expression}, 0) END + 0)"
    )


def _fields(parent: str, names: tuple[str, ...]) -> str:
    return ", ".join(
        _zero_if_missing(f'{parent}."{name}"') + f" AS {parent}_{name}"
        for name in names
    )


FLAT_FUNDS = f"""
    SELECT record_id, run_date, name, link, coalesce(rating, 0) AS rating, category, category_code,
           coalesce(asset_value, 0) AS asset_value, {_zero_if_missing("expense_ratio")} AS expense_ratio,
           fund_house, risk, risk_grade, return_grade,
           {_fields("fund_growth", _HORIZONS)}, {_fields("cat_growth", _HORIZONS)},
           {_zero_if_missing("credit_rating['AAA']")} AS credit_rating_aaa,
           {_zero_if_missing("credit_rating['AA']")} AS credit_rating_aa,
           top_holdings, {_fields("fund_risk", _MEASURES)}, {_fields("category_risk", _MEASURES)}
    FROM fund_records
"""

GROWTH_SCORES = f"""
    WITH returns (record_id, f1, f3, f5, f7, f10, c1, c3, c5, c7, c10) AS (
        SELECT record_id, COLUMNS('_growth_') FROM ({FLAT_FUNDS})
    ), parts AS (
        SELECT record_id,
               (f1 > f10)::INT + (f3 > c1)::INT + (f5 > c3)::INT + (f7 > c5)::INT + (f10 > c7)::INT AS wins,
               (f1 > c1)::INT + (f3 > c3)::INT + (f5 > c5)::INT + (f7 > c7)::INT + (f10 > c10)::INT AS aligned_wins,
               (sign(f1 - f3) + sign(f3 - f5) + sign(f5 - f7) + sign(f7 - f10))::INT AS trend
        FROM returns
    )
    SELECT record_id, wins, trend, 10 - wins - trend AS score, 10 - aligned_wins - trend AS aligned_score FROM parts
"""

CRITERION_RANKS = f"""
    WITH terms AS (
        SELECT record_id, run_date,
               dense_rank() OVER (PARTITION BY run_date ORDER BY credit_rating_aaa DESC) AS credit_rating_rank,
               dense_rank() OVER (PARTITION BY run_date ORDER BY asset_value DESC) AS asset_value_rank,
               dense_rank() OVER (PARTITION BY run_date ORDER BY fund_risk_sharpe DESC) AS sharpe_rank,
               dense_rank() OVER (PARTITION BY run_date ORDER BY fund_risk_alpha DESC) AS alpha_rank,
               dense_rank() OVER (PARTITION BY run_date ORDER BY fund_risk_mean DESC) AS mean_rank,
               dense_rank() OVER (PARTITION BY run_date ORDER BY expense_ratio) AS expense_ratio_rank,
               dense_rank() OVER (PARTITION BY run_date ORDER BY fund_risk_beta) AS beta_rank,
               dense_rank() OVER (PARTITION BY run_date ORDER BY fund_risk_std_dev) AS std_dev_rank,
               CASE WHEN risk = 'Low' THEN 1 ELSE 3 END AS risk_rank,
               score AS growth_score
        FROM ({FLAT_FUNDS}) JOIN ({GROWTH_SCORES}) USING (record_id)
    )
    SELECT *, credit_rating_rank + asset_value_rank + sharpe_rank + alpha_rank + mean_rank + expense_ratio_rank
              + beta_rank + std_dev_rank + risk_rank + growth_score AS total_rank
    FROM terms
"""

TOTAL_RANKS = f"""
    SELECT record_id, run_date, name, coalesce(rating, 0) AS rating, total_rank
    FROM fund_records JOIN ({CRITERION_RANKS}) USING (record_id, run_date)
"""

TOP_TEN = f"""
    SELECT run_date,
           row_number() OVER (PARTITION BY run_date ORDER BY rating DESC, total_rank, record_id)::INT AS position,
           record_id, name, rating, total_rank
    FROM ({TOTAL_RANKS})
    QUALIFY position <= 10
"""

RANK_CHANGES = f"""
    WITH daily AS (
        SELECT link, run_date, min(total_rank) AS total_rank
        FROM fund_records JOIN ({CRITERION_RANKS}) USING (record_id, run_date) GROUP BY ALL
    )
    SELECT today.*, earlier.run_date AS previous_date, today.total_rank - earlier.total_rank AS change
    FROM daily today ASOF LEFT JOIN daily earlier ON today.link = earlier.link AND today.run_date > earlier.run_date
"""

BAND_RANKS = f"""
    WITH banded AS (
        SELECT *,
               CASE WHEN expense_ratio <= 0.5 THEN 1 WHEN expense_ratio <= 1 THEN 2
                    WHEN expense_ratio <= 1.5 THEN 3 ELSE 4 END AS expense_band,
               CASE WHEN credit_rating_aa >= 80 THEN 4 WHEN credit_rating_aa > 50 THEN 5 ELSE 6 END AS credit_band
        FROM ({FLAT_FUNDS})
    )
    SELECT record_id, run_date, expense_band, credit_band,
           dense_rank() OVER (PARTITION BY run_date, credit_band ORDER BY credit_rating_aaa DESC) AS band_rank
    FROM banded
"""

CREDIT_POSITIONS = f"""
    SELECT record_id, credit_rating_aaa AS aaa_share, credit_rating_aa AS aa_share,
           row_number() OVER (ORDER BY credit_rating_aaa DESC, credit_rating_aa DESC, record_id) AS position
    FROM ({FLAT_FUNDS})
"""

CATEGORY_COUNTS = """
    SELECT category_code, count(*) AS records,
           row_number() OVER (ORDER BY count(*), category_code NULLS FIRST) AS position
    FROM fund_records GROUP BY category_code
"""

_LABEL_COUNTS = ", ".join(
    f"count(*) OVER (PARTITION BY coalesce({label}, '')) AS {label}_rows"
    for label in _LABELS
)
_LABEL_INDEX_EXPRS = ", ".join(
    f"(dense_rank() OVER (ORDER BY {label}_rows DESC, coalesce({label}, '')) - 1)::INT AS {label}_index"
    for label in _LABELS
)
LABEL_INDEXES = f"SELECT record_id, {_LABEL_INDEX_EXPRS} FROM (SELECT *, {_LABEL_COUNTS} FROM fund_records)"

CORRELATIONS = f"""
    WITH numbers AS (
        SELECT * EXCLUDE (run_date, name, link, top_holdings, {", ".join(_LABELS)})
        FROM ({FLAT_FUNDS})
        JOIN ({CRITERION_RANKS}) USING (record_id, run_date)
        JOIN ({LABEL_INDEXES}) USING (record_id)
    ), cells AS (
        UNPIVOT (SELECT record_id, COLUMNS(* EXCLUDE (record_id))::DOUBLE FROM numbers)
        ON COLUMNS(* EXCLUDE (record_id)) INTO NAME feature VALUE amount
    ), usable AS (
        SELECT record_id, feature,
               CASE WHEN bool_and(isfinite(amount)) OVER whole AND min(amount) OVER whole < max(amount) OVER whole
                    THEN amount END AS amount
        FROM cells WINDOW whole AS (PARTITION BY feature)
    )
    SELECT a.feature AS column_a, b.feature AS column_b, corr(a.amount, b.amount) AS correlation
    FROM usable a JOIN usable b USING (record_id)
    GROUP BY ALL
"""

_RISK_FEATURE_EXPRS = ", ".join(
    f"CASE WHEN isfinite(fund_risk.{name}) THEN fund_risk.{name} ELSE 0 END"
    for name in _MEASURES
)
CATEGORY_SILHOUETTES = f"""
    WITH points AS (
        SELECT record_id, category, [{_RISK_FEATURE_EXPRS}] AS point FROM fund_records WHERE category IS NOT NULL
    ), distances AS (
        SELECT p.record_id, p.category, q.category AS other,
               avg(pow(list_distance(p.point, q.point), 2)) FILTER (p.record_id <> q.record_id) AS distance
        FROM points p, points q GROUP BY ALL
    ), sides AS (
        SELECT record_id, category,
               min(distance) FILTER (category = other) AS a, min(distance) FILTER (category <> other) AS b
        FROM distances GROUP BY ALL
    ), scores AS (
        SELECT category, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
                              ELSE (b - a) / greatest(a, b) END AS score
        FROM sides
    )
    SELECT category, count(*) AS members, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
    FROM scores GROUP BY category
"""
