"""DuckDB SQL equivalents of the deterministic headline queries."""

# Spark's English stop words, excluding those with an apostrophe, since text cleaning strips apostrophes.
_STOP_WORDS = """
    a about above after again against all am an and any are as at be because been before being below between
    both but by can cannot could did do does doing don down during each few for from further had has have having
    he her here hers herself him himself his how i if in into is it its itself just me more most my myself no
    nor not now of off on once only or other ought our ours ourselves out over own s same she should so some
    such t than that the their theirs them themselves then there these they this those through to too under
    until up very was we were what when where which while who whom why will with would you your yours yourself
    yourselves
""".split()

CATEGORY_COUNTS = """
    SELECT category, count(*) AS headlines, row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST) AS position
    FROM headlines GROUP BY category
"""

WORDS = """
    WITH cleaned AS (
        SELECT headline_id, category, count(*) OVER (PARTITION BY category) AS in_category,
               lower(regexp_replace(title, '[^A-Za-z ]', '', 'g')) AS clean_title
        FROM headlines WHERE title IS NOT NULL AND category IN ('b', 'e', 'm', 't')
    )
    SELECT headline_id, category, (dense_rank() OVER (ORDER BY in_category DESC, category) - 1)::INT AS label,
           clean_title, regexp_extract_all(clean_title, '[a-z]+') AS words
    FROM cleaned
"""

TOKENS = f"""
    SELECT headline_id, category, [word FOR word IN words IF NOT list_contains({_STOP_WORDS}, word)] AS tokens
    FROM ({WORDS})
"""

_OCCURRENCES = f"SELECT headline_id, unnest(tokens) AS term FROM ({TOKENS})"

VOCABULARY = f"""
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_index,
           count(*) AS occurrences, count(DISTINCT headline_id) AS headlines
    FROM ({_OCCURRENCES}) GROUP BY term
"""

TERM_WEIGHTS = f"""
    SELECT headline_id, term, count(*)::INT AS term_count,
           count(*) * ln(((SELECT count(*) FROM ({WORDS})) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS tf_idf
    FROM ({_OCCURRENCES}) GROUP BY headline_id, term
"""

DISTINCTIVE_TERMS = f"""
    WITH titles AS ({TOKENS}), uses AS (
        SELECT category, term, count(*) AS n FROM (SELECT category, unnest(tokens) AS term FROM titles) GROUP BY ALL
    ), likelihoods AS (
        SELECT category, term, ln((coalesce(n, 0) + 1) / sum(coalesce(n, 0) + 1) OVER (PARTITION BY category)) AS own
        FROM (SELECT * FROM (SELECT DISTINCT category FROM titles), (SELECT DISTINCT term FROM uses))
        LEFT JOIN uses USING (category, term)
    ), ratios AS (
        SELECT a.category, a.term, a.own - max(b.own) AS log_ratio
        FROM likelihoods a LEFT JOIN likelihoods b ON a.term = b.term AND a.category <> b.category
        GROUP BY a.category, a.term, a.own
    )
    SELECT category,
           row_number() OVER (PARTITION BY category ORDER BY round(log_ratio, 9) DESC, term)::INT AS position,
           term, log_ratio
    FROM ratios QUALIFY position <= 20
"""
