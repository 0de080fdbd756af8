"""DuckDB reference SQL for the document queries."""

_WORDS = r"SELECT unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents"

WORD_COUNTS = f"SELECT word, count(*) AS occurrences FROM ({_WORDS}) GROUP BY word"

WORDS_BY_PREFIX = f"""
    SELECT substring(word, 1, 10) AS prefix, list(word ORDER BY word) AS words,
           list(occurrences ORDER BY word) AS counts, sum(occurrences)::BIGINT AS occurrences
    FROM ({WORD_COUNTS}) GROUP BY prefix
"""

LAST_THREE_WORDS = f"""
    SELECT row_number() OVER (ORDER BY word DESC)::INT AS position, word
    FROM (SELECT word FROM ({_WORDS}) ORDER BY word DESC LIMIT 3)
"""
