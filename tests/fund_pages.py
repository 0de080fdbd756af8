"""Synthetic fund pages, some deliberately malformed, and a reference parser that produces the expected results.

The reference parser builds a document tree with the standard library's HTML parser, and shares no code with the
regex-based extraction under test.
"""

import datetime
import json
import re
from html.parser import HTMLParser
from urllib.parse import urlsplit
from xml.etree.ElementTree import Element, SubElement

SITE = "https://funds.example:8443"


def make_edge_case_pages() -> list[tuple]:
    def make_row(*cells: object) -> str:
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"

    def make_table(table_id: str, *rows: str) -> str:
        return f'<table id="{table_id}"><thead><tr><th>x</th></tr></thead><tbody>{"".join(rows)}</tbody></table>'

    def make_fund(
        number: int,
        stars: str = '<img alt="4 star">',
        expense: str = "0.5",
        assets: str = "1,204",
    ) -> str:
        name = f'<a href="/funds/{number}/f?a=1&amp;b=2"> A &amp; <b>B</b>&#39;s&nbsp;</a> <a href="/buy">Buy</a>'
        return make_row(
            "",
            name,
            stars,
            "",
            '<a title="a > b &quot;c&quot;">BD</a>',
            "",
            expense,
            "",
            "",
            assets,
        )

    def make_listing(*rows: str) -> str:
        ignored_markup = "<!-- <tbody></tbody> --><script>'<tbody>'</script>"
        bodies = f"<tbody>{''.join(rows)}</tbody><tbody>{make_fund(99)}</tbody>"
        return json.dumps({"html_data": f"{ignored_markup}<table>{bodies}</table>"})

    def make_chart(grades: object, shares: object) -> str:
        return json.dumps({"categories": grades, "series": [{"data": shares}, 7]})

    attributes = [
        make_row("House", "<abbr>x</abbr><A HREF=/h> Öz &amp; Sons-2 </A>"),
        *[make_row("k", "v")] * 3,
        make_row("Risk", " Low"),
    ]
    attributes += [
        *[make_row("k", "v")] * 3,
        make_row("Grade", "&nbsp;Low\n"),
        make_row("Return", "&lt;b&gt;&apos;&#x1F600;&amp;lt;"),
    ]
    return_values = [
        "+1.5",
        "<span title='<td>'>--</span>",
        "1,204.50",
        "-1e2",
        ".5",
        "9",
    ]
    returns = make_row("Fund", "", *range(6), "&nbsp;", *return_values)
    uppercase_table = (
        make_table("?", returns, make_row(), returns)
        .upper()
        .replace("&NBSP;", "&nbsp;")
    )
    risk = make_row("Fund", "NaN", "inf", "1d", "5.", "n/a", " -0.25 ")
    holdings = [
        make_row(number, f" Bond {number % 3} " if number else "")
        for number in range(11)
    ]
    complete_page = (
        "<SCRIPT>\"<table id='risk-measures-table'></table>\"</SCRIPT >"
        + '<!-- <table id="debt-holdings-table"></table> -->'
        + '<table data-id="basic-investment-table" title=\'id="basic-investment-table"\'></table>'
        + make_table("basic-investment-table-old", make_row("x"))
        + make_table("BASIC-INVESTMENT-TABLE", make_row("x"))
        + make_table("basic-investment-table", *attributes)
        + uppercase_table.replace("?", "trailing-returns-table")
        + make_table("?", risk, risk, risk, make_row()).replace(
            'id="?"', "class=a ID = risk-measures-table"
        )
        + make_table(
            "debt-holdings-table",
            "<tr><th>Debt</th></tr>",
            *holdings,
            make_row("twelfth"),
        )
        + make_table("debt-holdings-table", make_row(1, "second table"))
        + "<p>"
        + "filler <i>text</i> " * 20_000
        + "</p>"
    )
    incomplete_page = (
        make_table("basic-investment-table", *attributes[:9])
        + make_table("trailing-returns-table", returns, returns)
        + make_table(
            "risk-measures-table", risk, risk, make_row("Category", 1, 2, "", 4, 5, 6)
        )
        + make_table("debt-holdings-table", *holdings[:10], make_row("one cell"))
    )
    no_tbody_rows_page = (
        make_table("basic-investment-table")
        + f'<table id="trailing-returns-table">{returns * 3}</table>'
        + f'<table id="debt-holdings-table">{holdings[1]}</table>'
    )
    missing_link_page = make_table(
        "basic-investment-table", make_row("House", "plain"), *attributes[1:]
    ) + make_table("debt-holdings-table")
    ragged_page = make_table(
        "basic-investment-table", *attributes, make_row("one cell")
    ) + make_table("debt-holdings-table", *holdings * 900)
    edge_case_funds = [
        '<tr><td colspan="10">Advert</td></tr>',
        make_fund(1),
        make_fund(1),
        make_fund(2, "<IMG src=x ALT=' 5 star '>", " 1e-1\n", "3.5"),
        make_fund(
            3, '<img data-alt="4 star"><img alt="4 star">', "--", "99999999999999999999"
        ),
        make_fund(4, "", "1,5", "&nbsp;-7"),
        make_fund(5, '<img alt="Unrated">'),
        make_fund(6).replace('title="a > b &quot;c&quot;"', ""),
        make_row("", "<a>No link</a>", "", "", '<a title="">X</a>', *[""] * 5),
        make_row("", '<a href="/funds">Short</a>', "", "", "<a title>X</a>", *[""] * 6),
        make_row("", "<a href=/funds/7/x>No category</a>", *[""] * 8),
    ]
    edge_case_chart = make_chart(
        ["b", "AAA", "B", "b", "", "é", "n"], [1, "66.5", None, 4.25, "--", 1e-7, 2, 9]
    )
    pages = [
        ("listing", "/list/1", 200, make_listing(make_fund(8))),
        ("listing", "/list/1", 200, make_listing(*edge_case_funds)),
        ("listing", "/list/1", 200, make_listing(make_fund(8))[:-5]),
        ("listing", "/list/1", 200, json.dumps({"html_data": 7})),
        ("listing", "/list/1", 503, make_listing(make_fund(8))),
        ("listing", "/list/2", 200, make_listing(make_fund(8))),
        ("listing", "/list/2", 200, json.dumps({"html_data": ""})),
        ("listing", "/list/3", 200, None),
        ("detail", "/funds/1/f?a=1&b=2", 200, incomplete_page),
        ("detail", "/funds/1/f?a=1&b=2", 200, complete_page),
        ("detail", "/funds/1/f?a=1&b=2", 200, None),
        ("detail", "/funds/2/f?a=1&b=2", 200, incomplete_page),
        ("detail", "/funds/3/f?a=1&b=2", 200, no_tbody_rows_page),
        ("detail", "/funds/4/f?a=1&b=2", 200, missing_link_page),
        ("detail", "/funds/5/f?a=1&b=2", 200, ""),
        ("detail", "/funds/9/f?a=1&b=2", 200, ragged_page),
        ("credit", "/credit/1", 200, make_chart(["AAA"], [1])),
        ("credit", "/other/1", 200, edge_case_chart),
        ("credit", "/credit/2", 200, make_chart(["AAA", "AA"], [1])),
        ("credit", "/credit/3", 200, make_chart(["AAA", 7], [1, 2])),
        ("credit", "/credit/4", 200, make_chart(["AAA", None], [1, 2])),
        ("credit", "/credit/5", 200, json.dumps({"categories": []})),
        ("credit", "/credit/6", 404, make_chart(["AAA"], [1])),
        ("credit", "/credit/9", 200, make_chart(["AAA"], [1]) + "x"),
        ("credit", "/credit/9", 200, make_chart("AAA", [1])),
        ("credit", "/credit/9", 200, make_chart(["AAA"], None)),
        ("credit", "/credit/9", 200, "[]"),
    ]
    dated_pages = [
        (day, *page)
        for day, fetched_pages in ((1, pages), (2, pages[:2]))
        for page in fetched_pages
    ]
    return [
        (page_id, datetime.date(2025, 3, day), kind, SITE + path, status, body)
        for page_id, (day, kind, path, status, body) in enumerate(dated_pages)
    ]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("root")]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("img", "input", "meta", "br"):
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag != "script":
            SubElement(self.open[-1], "text").text = data


def _parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.open[0]


def _extract_text(element: Element) -> str:
    return "".join(element.itertext())


def _parse_number(text: str, number_type: type) -> float:
    pattern = (
        r"[+-]?\d{1,18}"
        if number_type is int
        else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    return number_type(text.strip() if re.fullmatch(pattern, text.strip()) else 0)


def _parse_json_object(body: str) -> dict:
    try:
        document = json.loads(body)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def _extract_table_cells(element: Element) -> list[list[Element]]:
    return [row.findall("td") for row in element.iter("tr")]


def _table(body: str, table_id: str) -> Element | None:
    return _parse_html(body).find(f".//table[@id='{table_id}']")


def get_fetched_pages(pages: list[dict], kind: str) -> list[dict]:
    fetched_pages = [
        page
        for page in pages
        if page["kind"] == kind and page["status"] == 200 and page["body"] is not None
    ]
    return sorted(fetched_pages, key=lambda page: page["page_id"])


def parse_listings(pages: list[dict]) -> list[tuple]:
    valid_pages = [
        page
        for page in get_fetched_pages(pages, "listing")
        if isinstance(_parse_json_object(page["body"]).get("html_data"), str)
    ]
    funds = []
    for page in {
        (page["run_date"], page["url"]): page for page in valid_pages
    }.values():
        body = _parse_html(json.loads(page["body"])["html_data"]).find(".//tbody")
        for row_no, cells in enumerate(
            [] if body is None else _extract_table_cells(body)
        ):
            if (
                len(cells) < 10
                or cells[1].find(".//a") is None
                or cells[4].find(".//a") is None
            ):
                continue
            name = cells[1].find(".//a")
            image = cells[2].find(".//img")
            category = cells[4].find(".//a")
            link = name.get("href")
            page_url = urlsplit(page["url"])
            segments = urlsplit(link or "").path.split("/")
            funds.append(
                (
                    page["page_id"],
                    row_no,
                    page["run_date"],
                    _extract_text(name),
                    link,
                    _parse_number(
                        (
                            ""
                            if image is None
                            else image.get("alt", "").replace(" star", "")
                        ),
                        int,
                    ),
                    category.get("title"),
                    _extract_text(category),
                    _parse_number(_extract_text(cells[9]).replace(",", ""), int),
                    _parse_number(_extract_text(cells[6]), float),
                    (
                        None
                        if link is None
                        else f"{page_url.scheme}://{page_url.netloc}{link}"
                    ),
                    segments[2] if len(segments) > 2 else None,
                )
            )
    return funds


def read_attributes(body: str) -> tuple[str, list]:
    table = _table(body, "basic-investment-table")
    rows = (
        []
        if table is None
        else [cells for cells in _extract_table_cells(table) if cells]
    )
    if not rows:
        return "missing", []
    if len(rows) < 10 or min(map(len, rows)) < 2 or rows[0][1].find(".//a") is None:
        return "damaged", []
    fund_house = " ".join(
        re.findall("[A-Za-z0-9]+", _extract_text(rows[0][1].find(".//a")))
    )
    return "ok", [
        fund_house,
        _extract_text(rows[4][1]),
        _extract_text(rows[8][1]).strip(),
        _extract_text(rows[9][1]).strip(),
    ]


def _parse_comparison(
    body: str, table_id: str, start: int, stop: int
) -> tuple[str, list]:
    table = _table(body, table_id)
    if table is None:
        return "missing", []
    rows = (
        [] if table.find("tbody") is None else _extract_table_cells(table.find("tbody"))
    )
    texts = [
        [_extract_text(cell).strip() for cell in cells if _extract_text(cell).strip()]
        for cells in rows
    ]
    if len(texts) < 3 or min(len(texts[0]), len(texts[2])) < stop:
        return "damaged", []
    return "ok", [
        _parse_number(text, float)
        for text in texts[0][start:stop] + texts[2][start:stop]
    ]


def read_returns(body: str) -> tuple[str, list]:
    return _parse_comparison(body, "trailing-returns-table", 7, 12)


def read_risk_measures(body: str) -> tuple[str, list]:
    return _parse_comparison(body, "risk-measures-table", 1, 7)


def read_holdings(body: str) -> tuple[str, list]:
    table = _table(body, "debt-holdings-table")
    if table is None:
        return "missing", []
    if table.find("tbody") is None:
        return "damaged", []
    rows = [cells for cells in _extract_table_cells(table.find("tbody")) if cells][:11]
    if any(len(cells) < 2 for cells in rows):
        return "damaged", []
    return "ok", [_extract_text(cells[1]).strip() for cells in rows]


def read_credit_mix(body: str) -> tuple[str, list, list]:
    chart = _parse_json_object(body)
    grades = chart.get("categories")
    shares = chart.get("series", [{}])[0].get("data") or []
    if (
        not isinstance(grades, list)
        or not all(isinstance(grade, str) for grade in grades)
        or len(shares) < len(grades)
    ):
        return "damaged", [], []
    share_by_grade = dict(
        sorted(
            {
                grade: _parse_number(str(share), float)
                for grade, share in zip(grades, shares)
            }.items()
        )
    )
    return "ok", list(share_by_grade), list(share_by_grade.values())


def parse_records(pages: list[dict]) -> list[tuple]:
    details = {
        (page["run_date"], page["url"]): page["body"]
        for page in get_fetched_pages(pages, "detail")
    }
    charts = {
        (page["run_date"], page["url"].split("/")[-1]): page["body"]
        for page in get_fetched_pages(pages, "credit")
    }
    records = []
    for *listing_fields, detail_url, fund_id in parse_listings(pages):
        body = details.get((listing_fields[2], detail_url), "")
        parsers = (read_attributes, read_returns, read_risk_measures, read_holdings)
        statuses, (attributes, returns, risk, holdings) = zip(
            *(parse(body) for parse in parsers)
        )
        credit_status, *credit = read_credit_mix(
            charts.get((listing_fields[2], fund_id), '{"categories": []}')
        )
        sections = (
            *(attributes or [""] * 4),
            returns[:5],
            returns[5:],
            *credit,
            holdings,
            risk[:6],
            risk[6:],
        )
        records.append(
            (*listing_fields, *sections, "damaged" in (*statuses, credit_status))
        )
    return records
