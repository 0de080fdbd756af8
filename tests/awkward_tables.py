"""Small edge-case tables with nulls, NaN, infinities, ties, duplicates and unusual strings.

All data is synthetic, including the intentionally malformed JSON, CSV and HTML.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.fund_pages import make_edge_case_pages
from tests.support import INF, NAN

# Strings that differ only in case or whitespace, need quoting, or sort differently in UTF-16 than by code point.
EDGE_CASE_STRINGS = [
    None,
    "",
    "a",
    "A",
    "a ",
    " a",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "\uff5e",
    "\U0001f600",
]
EDGE_CASE_NUMBERS = [None, NAN, 0.0, -0.0, 0.5, 1.0, 1.5, -2.25, 7.125]


def write_edge_case_tables(output_dir: Path, reference_dir: Path) -> None:
    """Write each edge-case table to ``output_dir``, using the schema of the matching table in ``reference_dir``."""
    builders = {
        "fund_records": _make_fund_records,
        "fund_pages": lambda _: make_edge_case_pages(),
        "heart_records": _make_heart_records,
        "passengers": _make_passengers,
        "headlines": _make_headlines,
        "products": _make_products,
        "product_vectors": _make_product_vectors,
        "reviews": _make_reviews,
        "travel_feeds": _make_travel_feeds,
        "travel_messages": _make_travel_messages,
        "auction_bids": _make_auction_bids,
        "landed_lines": _make_landed_lines,
        "documents": _make_documents,
        "customer": _make_customers,
    }
    for name, build in builders.items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet").remove_metadata()
        rows = [dict(zip(schema.names, row)) for row in build(random.Random(name))]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _make_fund_records(rng: random.Random) -> list[tuple]:
    def make_struct(field_names: str, extra_values: tuple = ()) -> dict | None:
        values = {
            name: rng.choice([*EDGE_CASE_NUMBERS, *extra_values])
            for name in field_names.split()
        }
        return None if rng.random() < 0.1 else values

    def make_rating_allocations() -> list | None:
        ratings = rng.sample(
            ["AAA", "AA", "aaa", "AA+", "B.B", "Cash / Other"], rng.randint(0, 4)
        )
        values = [
            (rating, rng.choice([None, NAN, -0.0, 50.0, 50.5, 79.9, 80.0]))
            for rating in ratings
        ]
        return None if rng.random() < 0.1 else values

    return_periods = "1y 3y 5y 7y 10y"
    risk_metrics = "mean std_dev sharpe sortino beta alpha"
    return [
        (
            index,
            datetime.date(2025, 3, 1 if index == 0 else rng.choice([2, 3])),
            rng.choice(EDGE_CASE_STRINGS[1:]),
            f"/funds/{index % 50}",
            rng.choice([None, 0, 3, 5]),
            "alone" if index == 1 else rng.choice(EDGE_CASE_STRINGS),
            "constant",
            rng.choice([None, 0, 10, 2**53, 2**53 + 1]),
            rng.choice(EDGE_CASE_NUMBERS),
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice([None, "Low", "Low ", "low", "High"]),
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(EDGE_CASE_STRINGS),
            make_struct(return_periods),
            make_struct(return_periods),
            make_rating_allocations(),
            rng.choice([None, [], ["b", None, "a"]]),
            make_struct(
                risk_metrics, extra_values=(INF, -INF) if index % 40 == 7 else ()
            ),
            make_struct(risk_metrics),
        )
        for index in range(90)
    ]


def _make_heart_records(rng: random.Random) -> list[tuple]:
    def maybe_inject_outlier(outlier: float, default: float) -> float:
        return outlier if rng.random() < 0.06 else default

    return [
        (
            index,
            maybe_inject_outlier(None, rng.randint(30, 70)),
            1,
            rng.randint(0, 3),
            maybe_inject_outlier(5, rng.randint(800, 810)),
            maybe_inject_outlier(rng.randint(900, 5000), rng.randint(150, 300)),
            maybe_inject_outlier(40, rng.randint(-3, 0)),
            rng.randint(0, 2),
            rng.randint(100, 190),
            rng.randint(0, 1),
            maybe_inject_outlier(
                rng.choice([None, NAN, INF, -INF]),
                rng.choice([-0.5, -0.0, 0.0, 0.0, 0.0, 0.25, 0.5, 6.0]),
            ),
            rng.randint(0, 2),
            maybe_inject_outlier(4, 0),
            maybe_inject_outlier(0, rng.randint(7, 8)),
            maybe_inject_outlier(rng.choice([None, 2]), rng.randint(0, 1)),
        )
        for index in range(240)
    ]


def _make_passengers(rng: random.Random) -> list[tuple]:
    names = [
        None,
        "",
        "No title",
        "St. John, Mr. A",
        "Doe, Ms. B",
        "Roe, Dona. C",
        "Poe, mr. D",
        "Öz, éRev. E",
    ]
    names += ['Loe, Master. "F"', "Moe, the Countess. G", "Noe, Dr. H"]
    return [
        (
            index,
            rng.choice([None, 0, 0, 1, 1, 2]),
            rng.choice([None, 1, 2, 3, 3, 3]),
            rng.choice(names),
            rng.choice([None, "female", "Female", "male", "male"]),
            rng.choice([None, NAN, INF, 0.0, 5.9, 6.0, 30.0, 41.0, 63.5]),
            rng.choice([None, 0, 0, 1, 3, 4]),
            rng.choice([None, 0, 0, 0, 2]),
            "shared",
            rng.choice([None, NAN, -INF, -0.0, 0.0, 7.25, 30.0, 199.99, 200.0]),
            None,
            rng.choice([None, "", "C"]),
        )
        for index in range(200)
    ]


def _make_headlines(rng: random.Random) -> list[tuple]:
    titles = [
        None,
        "",
        " ",
        "The Of And",
        "U.S.-China talks",
        "  Talks  talks TALKS ",
        "tab\tand\r\nbreak 42",
    ]
    titles += [
        "Café \u212aelvin İstanbul",
        "no\u00a0break",
        'He said "no", didn\'t he',
        "word " * 700,
    ]
    categories = [None, "b", "e", "m", "t", "B", "b ", ""]
    return [
        (index, rng.choice(titles), "Wire", rng.choice(categories))
        for index in range(150)
    ]


def _make_products(rng: random.Random) -> list[tuple]:
    category_paths = [
        None,
        [],
        ["Home", None],
        ["Refrigerators", "Parts"],
        ["Home", "Refrigerators"],
        ["refrigerators"],
    ]
    rows = [
        (
            f"P{rng.randrange(60)}",
            f"title {index}",
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(category_paths),
            images,
        )
        for index, images in enumerate(
            rng.choices([None, [], [None, "b.jpg"], ["a.jpg", "b.jpg"]], k=90)
        )
    ]
    return [
        *rows,
        *rows[:5],
        ("p1", None, None, ["Single"], None),
        ("P1 ", None, None, None, None),
    ]


def _make_product_vectors(rng: random.Random) -> list[tuple]:
    def make_vector() -> list | None:
        base = [rng.uniform(-1, 1) for _ in range(25)]
        constant_vectors = [[value] * 25 for value in (0.5, 2.0, -1.0, 0.0)]
        well_formed = [
            base,
            base,
            base,
            [9 * value for value in base],
            *constant_vectors,
        ]
        return rng.choice(
            [
                *well_formed,
                None,
                base[:24],
                [None, *base[1:]],
                [NAN, *base[1:]],
                [INF, *base[1:]],
            ]
        )

    models = [("old", 100), ("new-a", 200), ("new-b", 200)]
    rows = [
        (f"P{index}", make_vector(), *model)
        for index in range(70)
        for model in rng.sample(models, rng.randint(0, 3))
    ]
    return [*rows, *rows[:10], ("p1", [1.0] * 25, "old", 100)]


def _make_reviews(rng: random.Random) -> list[tuple]:
    return [
        (
            "P0" if rng.random() < 0.35 else f"P{rng.randrange(70)}",
            rng.choice(
                [None, "", "r1", "R1", *[f"R{index}" for index in range(2, 20)]]
            ),
            rng.choice([None, NAN, INF, 1.0, 2.0, 3.5, 4.0, 5.0, 5.0]),
            None,
        )
        for _ in range(400)
    ]


def _make_travel_entries() -> list[dict]:
    times = [
        "1/2/2025",
        " 01/02/2025 3:04:05 ",
        "29/02/2024 23.59",
        "29/02/2025",
        "31/04/2025 10:00",
        "1/13/2025",
    ]
    times += [
        "1/2/25",
        "1/2/2025 24:00",
        "1/2/2025 1:60",
        "1/2/2025 1:2:60",
        "1/2/2025  1:02",
        "1/2/2025 1.02.03",
    ]
    times += ["2025-02-01", "1/2/2025\n", "\u0661/2/2025", "", None]
    address = 'Café "\U0001f68c"\nGate 2'
    entries = [
        {"pid": "P35", "address": address, "timefrom": time, "timeto": "9/9/2025 9:9"}
        for time in times
    ]
    return [
        *entries,
        {},
        {"pid": 35, "PID": "ignored", "extra": {"pid": "nested"}},
        {"address": ""},
    ]


def _make_travel_feeds(rng: random.Random) -> list[tuple]:
    payload = json.dumps({"travel_history": _make_travel_entries()})
    bodies = [
        payload,
        payload,
        None,
        "",
        "<html>busy</html>",
        payload[:-1],
        payload[:200],
        payload + " trailing",
        f"[{payload}]",
    ]
    histories = [
        [],
        None,
        {"pid": "P1"},
        [{"pid": "P1"}, None],
        [{"pid": "P1"}, 7],
        [[{"pid": "P1"}]],
        "text",
    ]
    bodies += [json.dumps({"travel_history": history}) for history in histories]
    bodies += [
        "{'travel_history': [{'pid': 'P1'}]}",
        '{"Travel_History": [{"pid": "P1"}]}',
    ]
    return [
        (index, datetime.datetime(2025, 3, 1), body)
        for index, body in enumerate(bodies)
    ]


def _make_travel_messages(rng: random.Random) -> list[tuple]:
    values = [
        json.dumps(entry, ensure_ascii=False).encode()
        for entry in _make_travel_entries()
    ]
    values += [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'[{"pid": "P1"}]',
        b'{"pid": "P1"',
        b'{"pid": "P1"}}',
        b"{'pid': 'P1'}",
    ]
    sent_at = datetime.datetime(2025, 3, 1)
    keys = [None, b"", "clé".encode()]
    return [
        (3 * index, sent_at, rng.choice(keys), value)
        for index, value in enumerate(values)
    ]


def _make_auction_bids(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([-1, 1, 2, 2**60]),
            rng.choice([*EDGE_CASE_NUMBERS, INF]),
            None,
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice([None, -2, 0, 31]),
            0.99,
            rng.choice(
                [None, None, None, 100.0, 100.5, 150.0, 177.5, 177.5, -INF]
                + [NAN, INF] * (index % 10 == 0)
            ),
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice([None, 3, 7]),
        )
        for index in range(80)
    ]
    return [*rows, *rows[:8], (5, None, None, None, None, None, None, "no price", None)]


def _make_landed_lines(rng: random.Random) -> list[tuple]:
    bid_header = "auctionid,bid,bidtime,bidder,bidderrate,openbid,price,item,daystolive"
    game_header = "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales"
    play_header = "EventID,CustomerID,TrackID,Mobile"
    files = {
        "auctions-0.csv": [
            bid_header,
            '1,2.5,0.1,ann,3,1,9.5,"lens, 7"" dial",7',
            '1,2.5,0.1,ann,3,1,9.5,"lens, 7"" dial",7',
            "2,1e2,.5, padded ,-2,1,9,back\\slash ,3",
            ",,,,,,,,",
            "",
            bid_header,
            "3,$5.99,0.1,bo,3,1,9.5,radio,7",
            "3,1,0.1,bo,3,1,n/a,radio,7",
            "3,1,0.1,bo,3,1,9.5,radio,2.5",
            "3,1,0.1,bo,3000000000,1,9.5,radio,7",
            "3,1,0.1,bo,3,1,9.5,radio",
            "3,1,0.1,bo,3,1,9.5,radio,7,",
        ],
        "auctions-1.csv": [
            "9,9,9,first line,9,9,9,is skipped,9",
            '4,1,0.1,"",3,1,9.5,#écran,7',
        ],
        "auctions-2.csv": [bid_header],
        "games-0.csv": [
            game_header,
            '1,"Kart, ""Deluxe""",3D,2008,Race,,1,0.50,1e3,1,2',
            "2,Quest,2600,N/A,Role,,2,1,1,99999999999999999999,2",
            "",
            "3,Short,1f,2008",
            "4,Shorter",
            "5, Long ,64, 2008,Race,,1,1,1,1,2,surplus",
        ],
        "games-1.csv": [game_header, "3000000000,Yearless,64,,Race,,1,1,1,1,2"],
        "listeners-0.csv": [
            "\ufeffCustID,Name,Gender",
            '1,"Doe, A",F',
            '1,"Doe, A",F',
            "02,B,f",
            ",C,M",
            "3,D,",
            "9,E,X",
        ],
        "listeners-1.csv": ["CustID,Name,Gender", "CustID,Name,Gender", "x,F,M"],
        "plays-0.csv": [
            "\ufeff" + play_header,
            "1,1,5,true",
            "1,1,5,true",
            "2,2,5,FALSE",
            "3,,5,",
        ],
        "plays-1.csv": [
            play_header,
            "4,3,bad,true",
            "5,7,5,true",
            "6,1.0,5,true",
            "7,x,5,true",
        ],
        "people-0.json": [
            '{"id": 1, "name": "Z\\u00e9", "address": {"city": "A", "state": "B", "geo": {"lat": 1}}, "tags": ["x"]}',
            '{"id": "pending", "name": "", "address": {"city": "C"}, "tags": [], "score": 1, "remark": null}',
            '{"ID": 3, "Name": "upper", "address": null, "score": 1.0, "active": true, "empty": {}}',
            '{"id": 4.5, "address": {"geo": {"lat": 2, "deep": {"er": false}}}, "big": 99999999999999999999}',
            '{"id": 5, "name": "cut", "only_in_cut_line": 1, "address": {"city": "D"',
            '{"id": 6, "only_in_trailing_line": 1} trailing',
            "",
            "  ",
            "42",
        ],
    }
    return [
        (file_name, line_number, file_name.split("-")[0], line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _make_documents(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        " \n",
        "The the the,\tthe",
        "one\r\ntwo\rthree\n\nfour\r",
        "\U0001f600 \U0001f600 \uff5e",
    ]
    texts += ["abcdefghijK abcdefghijk abcdefghij abcdefghijk", "\U0001f600" * 11]
    texts += ["ΟΔΟΣ İstanbul no\u00a0break\u2003wide"]
    return [(index, text) for index, text in enumerate([*texts, texts[3]])]


def _make_customers(rng: random.Random) -> list[tuple]:
    keys = [-(2**40), -1, 0, *range(1, 30), 2**40]
    return [
        (
            key,
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice([None, 3]),
            rng.choice([None, -0.1]),
            rng.choice(EDGE_CASE_STRINGS),
        )
        for key in keys
    ]
