"""DuckDB reference SQL for the deterministic auction queries."""

OVERVIEW = """
    SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE auction_bids)) AS column_count,
           count(DISTINCT auctionid) AS auctions, count(DISTINCT bidder) AS bidders,
           (SELECT count(*) FROM (SELECT DISTINCT bidder FROM auction_bids)) AS bidders_with_null,
           sum(bid) FILTER (isfinite(bid)) AS bid_sum, avg(bid) FILTER (isfinite(bid)) AS bid_mean
    FROM auction_bids
"""

BID_COUNTS = "SELECT auctionid, bid, count(*) AS bids FROM auction_bids GROUP BY ALL"

EXPENSIVE_BIDS = """
    SELECT auctionid, bid, item, price, 2 * price AS double_price, price > 150 AS over_150, price = 177.5 AS at_target
    FROM auction_bids WHERE isfinite(price) AND price > 100
"""

ITEM_MAXIMA = """
    SELECT item, count(*) AS bids, max(auctionid) AS max_auctionid, max(bid) AS max_bid, max(bidtime) AS max_bidtime,
           max(bidderrate) AS max_bidderrate, max(openbid) AS max_openbid, max(price) AS max_price,
           max(daystolive) AS max_daystolive,
           row_number() OVER (ORDER BY max(price) DESC NULLS LAST, item NULLS FIRST) AS position
    FROM auction_bids GROUP BY item
"""

ITEM_DURATION_GRID = """
    SELECT * FROM (SELECT DISTINCT item FROM auction_bids), (SELECT DISTINCT daystolive FROM auction_bids)
"""

# Parse each non-blank landed line into unquoted CSV ``fields``. Empty fields become null.
LANDED_FIELDS = """
    SELECT folder, line_no, line,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landed_lines WHERE trim(line) <> ''
"""

_TYPED_LINES = rf"""
    WITH lines AS (
        SELECT line, fields,
               [CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN field END FOR field IN fields] AS integers
        FROM ({LANDED_FIELDS}) WHERE folder = 'auctions' AND line_no > 1
    ), typed AS (
        SELECT line, fields, try_cast(integers[1] AS BIGINT) AS auctionid, try_cast(fields[2] AS DOUBLE) AS bid,
               try_cast(fields[3] AS DOUBLE) AS bidtime, fields[4] AS bidder,
               try_cast(integers[5] AS INT) AS bidderrate,
               try_cast(fields[6] AS DOUBLE) AS openbid, try_cast(fields[7] AS DOUBLE) AS price, fields[8] AS item,
               try_cast(integers[9] AS INT) AS daystolive
        FROM lines
    )
    SELECT * EXCLUDE (fields),
           len(fields) = 9 AND list_count(fields) = list_count([bidder, item])
               + list_count([auctionid, bid, bidtime, bidderrate, openbid, price, daystolive]) AS fits
    FROM typed
"""

LANDED_BIDS = f"SELECT * EXCLUDE (line, fits) FROM ({_TYPED_LINES}) WHERE fits"

ALL_BIDS = f"SELECT * FROM auction_bids UNION ALL {LANDED_BIDS}"

REJECTED_LINES = f"SELECT line, count(*) AS occurrences FROM ({_TYPED_LINES}) WHERE NOT fits GROUP BY line"
