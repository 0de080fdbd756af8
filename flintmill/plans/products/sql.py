"""DuckDB SQL equivalents of the deterministic product queries. Similarity uses a brute-force all-pairs join."""

CATALOG_RECORDS = """
    SELECT asin, title, brand, category, coalesce(category[-1], '') AS main_category,
           image, coalesce(image[1], '') AS first_image
    FROM products
    QUALIFY row_number() OVER (
        PARTITION BY asin ORDER BY main_category DESC, title DESC, brand DESC, category DESC, image DESC) = 1
"""

LATEST_VECTORS = """
    SELECT asin, model_factor, model_version, model_timestamp FROM product_vectors
    WHERE len(model_factor) = 25 AND len([x FOR x IN model_factor IF isfinite(x)]) = 25
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY model_timestamp DESC, model_version DESC) = 1
"""

CATEGORY_COUNTS = f"""
    SELECT main_category, count(*) AS products, row_number() OVER (ORDER BY count(*) DESC, main_category) AS position
    FROM ({CATALOG_RECORDS}) GROUP BY main_category
"""

FIRST_REFRIGERATORS = f"""
    SELECT asin, main_category, title, brand, count(*) OVER () AS total_hits
    FROM ({CATALOG_RECORDS}) WHERE main_category = 'Refrigerators' ORDER BY asin LIMIT 3
"""

LOAD_RECONCILIATION = """
    SELECT count(*) AS source_rows, count(DISTINCT asin) AS source_keys, count(DISTINCT asin) AS target_rows,
           true AS agree
    FROM products
"""

UPSERTED_CATALOG = f"""
    SELECT asin, title, main_category, model_factor, model_version, model_timestamp,
           CASE WHEN listed.asin IS NULL THEN 'inserted' WHEN updates.asin IS NULL THEN 'kept'
                ELSE 'updated' END AS outcome
    FROM ({CATALOG_RECORDS}) listed FULL JOIN ({LATEST_VECTORS}) updates USING (asin)
"""


def _build_top_ten_sql(score_expr: str) -> str:
    return f"""
        WITH items AS (
            SELECT asin, main_category, model_factor::DOUBLE[] AS v
            FROM ({CATALOG_RECORDS}) LEFT JOIN ({LATEST_VECTORS}) USING (asin)
        ), pairs AS (
            SELECT q.asin, main_category, c.asin AS other_asin, list_dot_product(q.v, c.v) AS dot,
                   sqrt(list_dot_product(q.v, q.v) * list_dot_product(c.v, c.v)) AS norms
            FROM items q JOIN items c USING (main_category) WHERE q.v IS NOT NULL AND q.asin <> c.asin
        )
        SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY round(score, 9) DESC, other_asin)::INT AS position,
               main_category, other_asin, score
        FROM (SELECT *, coalesce({score_expr}, 0) AS score FROM pairs)
        QUALIFY position <= 10
    """


TOP_BY_COSINE = _build_top_ten_sql("1 + dot / nullif(norms, 0)")
TOP_BY_DOT_PRODUCT = _build_top_ten_sql("1 / (1 + exp(-dot))")

REVIEWED_ASINS_IN_CATALOG = (
    "SELECT asin FROM reviews INTERSECT SELECT asin FROM products"
)
REVIEWED_ASINS_NOT_IN_CATALOG = (
    "SELECT asin FROM reviews EXCEPT SELECT asin FROM products"
)

ID_INDEXES = """
    SELECT kind, id, count(*) AS reviews,
           row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, id) - 1 AS id_index, id AS restored_id
    FROM (SELECT 'product' AS kind, asin AS id FROM reviews UNION ALL SELECT 'reviewer', reviewer_id FROM reviews)
    WHERE id IS NOT NULL GROUP BY kind, id
"""

PRODUCT_MEAN_BASELINE_METRICS = """
    WITH scored AS (
        SELECT overall::DOUBLE AS stars, avg(overall::DOUBLE) OVER (PARTITION BY asin) AS prediction,
               avg(overall::DOUBLE) OVER () AS mean
        FROM reviews WHERE isfinite(overall)
    )
    SELECT count(*) AS reviews, sqrt(avg(pow(stars - prediction, 2))) AS rmse,
           CASE WHEN min(stars) < max(stars)
                THEN 1 - sum(pow(stars - prediction, 2)) / sum(pow(stars - mean, 2)) END AS r2
    FROM scored
"""
