"""DuckDB SQL equivalents of the deterministic travel queries."""

ENTRIES = """
    WITH histories AS (
        SELECT response_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.travel_history[*]') END AS entries
        FROM travel_feeds
    ), unpacked AS (
        SELECT response_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM histories
        WHERE len([item FOR item IN entries IF json_type(item) = 'OBJECT']) = len(entries)
    )
    SELECT response_id, (place - 1)::INT AS entry_no, entry->>'pid' AS pid, entry->>'address' AS address,
           entry->>'timefrom' AS timefrom, entry->>'timeto' AS timeto
    FROM unpacked
"""


def _build_day_first_timestamp_sql(column: str) -> str:
    formats = ["%d/%m/%Y", "%d/%m/%Y %H:%M:%S", "%d/%m/%Y %H:%M", "%d/%m/%Y %H.%M"]
    matches_pattern = (
        rf"regexp_full_match({column}, ' *\d\d?/\d\d?/\d{{4}}( [\d:.]+)? *')"
    )
    return (
        f"CASE WHEN {matches_pattern} THEN try_strptime(trim({column}), {formats}) END"
    )


TIMELINE = f"SELECT *, {_build_day_first_timestamp_sql('timefrom')} AS started_at, {_build_day_first_timestamp_sql('timeto')} AS ended_at FROM ({ENTRIES})"

PERSON_TIMELINE = f"""
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY started_at NULLS FIRST, response_id, entry_no) AS stop_no
    FROM ({TIMELINE})
"""

PUBLISHED_MESSAGES = f"""
    SELECT *, json_object('pid', pid, 'address', address, 'timefrom', timefrom, 'timeto', timeto)::VARCHAR AS message
    FROM ({ENTRIES})
"""
