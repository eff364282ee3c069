"""Rate extraction against a plain-Python HTML parser and JSON reader."""

import json
import math
import re
from html.parser import HTMLParser

import pytest

from cardflow.operators import rates
from cardflow.sources.tables import read_table

from .conftest import table_dir
from .helpers import assert_same_rows, rows

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


class RateTableRows(HTMLParser):
    """Body rows of tables whose class list holds 'table-responsive', as cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.in_body, self.row, self.cell, self.rows = [], 0, None, None, []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            classes = (dict(attrs).get("class") or "").split()
            self.tables.append("table-responsive" in classes)
        elif tag == "tbody" and self.tables and self.tables[-1]:
            self.in_body += 1
        elif tag == "tr" and self.in_body:
            self.row = []
        elif tag == "td" and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag == "table" and self.tables:
            self.tables.pop()
        elif tag == "tbody" and self.in_body:
            self.in_body -= 1
        elif tag == "td" and self.cell is not None:
            self.row.append("".join(p.strip() for p in self.cell if p.strip()))
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def page_rows(html):
    if html is None:
        return []
    parser = RateTableRows()
    parser.feed(html)
    return parser.rows


def number(text):
    t = text.strip()
    return float(t) if DECIMAL.fullmatch(t) else None


def page_outcome(html):
    found = page_rows(html)
    if not found:
        return "no_table", None
    usd = next((r for r in found if len(r) >= 5 and r[0].upper() == "USD"), None)
    if usd is None:
        return "no_usd_row", 24000.0
    value = number(usd[4].replace(",", ""))
    return ("found", value) if value is not None else ("bad_cell", None)


def api_value(api_json):
    try:
        vnd = json.loads(api_json)["rates"]["VND"]
    except (TypeError, ValueError, KeyError):
        return None
    if isinstance(vnd, bool):
        return None
    if isinstance(vnd, (int, float)):
        return None if math.isnan(vnd) else float(vnd)
    if isinstance(vnd, str):
        return number(vnd)
    return None


def resolved(api_json, html):
    api = api_value(api_json)
    if api is not None:
        return api
    outcome, value = page_outcome(html)
    return {"found": value, "no_usd_row": 24000.0}.get(outcome, 26000.0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snapshots(request, spark):
    df = read_table(spark, table_dir(request.param), "rate_snapshots")
    return df, df.select("snapshot_id", "api_json", "html").collect()


def test_html_rows_match_python_parser(snapshots):
    df, local = snapshots
    want = [(sid, i + 1, cells) for sid, _, html in local for i, cells in enumerate(page_rows(html))]
    assert_same_rows(rows(rates.html_rate_rows(df)), want)


def test_page_outcomes_match_python_parser(snapshots):
    df, local = snapshots
    want = [(sid, *page_outcome(html)) for sid, _, html in local]
    assert_same_rows(rows(rates.rate_from_html(df)), want)
    outcomes = {r[1] for r in want}
    assert {"found", "no_table"} <= outcomes


def test_api_and_resolved_rates(snapshots):
    df, local = snapshots
    assert_same_rows(rows(rates.rate_from_json(df)), [(sid, api_value(a)) for sid, a, _ in local])
    assert_same_rows(rows(rates.resolve_rates(df)), [(sid, resolved(a, h)) for sid, a, h in local])


# Made-up bank page: a EUR row, a lower-case USD row inside <b>, then a second USD row.
PAGE = """<table class="table table-responsive"><tbody>
  <tr><td>EUR</td><td>Euro</td><td>1</td><td>2</td><td>27,000</td></tr>
  <tr><td> <b>usd</b> </td><td>Dollar</td><td>1</td><td>2</td><td> 25,450.00 </td></tr>
  <tr><td>USD</td><td>Repeat</td><td>1</td><td>2</td><td>9</td></tr>
</tbody></table>"""
EUR_ONLY = '<table class="table-responsive"><tbody><tr><td>EUR</td><td>a</td><td>1</td><td>2</td><td>3</td></tr></tbody></table>'
FOUR_CELLS = '<table class="table-responsive"><tbody><tr><td>USD</td><td>a</td><td>1</td><td>2</td></tr></tbody></table>'
DASH = '<table class="table-responsive"><tbody><tr><td>USD</td><td>a</td><td>1</td><td>2</td><td>-</td></tr></tbody></table>'
OTHER_CLASS = '<table class="rates"><tbody><tr><td>USD</td><td>a</td><td>1</td><td>2</td><td>5</td></tr></tbody></table>'


def test_fallback_cases(spark):
    cases = [
        (1, '{"rates":{"VND":25432.5}}', PAGE, 25432.5),
        (2, '{"rates":{"VND":"25000"}}', PAGE, 25000.0),
        (3, '{"success":false}', PAGE, 25450.0),
        (4, "oops", EUR_ONLY, 24000.0),
        (5, None, FOUR_CELLS, 24000.0),
        (6, None, DASH, 26000.0),
        (7, None, OTHER_CLASS, 26000.0),
        (8, None, None, 26000.0),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "snapshot_id long, api_json string, html string")
    got = dict(rows(rates.resolve_rates(df)))
    assert got == {c[0]: c[3] for c in cases}


def test_cell_entities_match_python_parser(spark):
    # Made-up page cells with named and numeric character references.
    cells = ["&#36;1&#44;000", "caf&#xE9; &amp; bar", "&lt;b&gt; &#x1F4B5;", "a&nbsp;b", "&#0; &#1114112;"]
    html = '<table class="table-responsive"><tbody><tr>' + "".join(f"<td>{c}</td>" for c in cells) + "</tr></tbody></table>"
    df = spark.createDataFrame([(1, html)], "snapshot_id long, html string")
    assert rows(rates.html_rate_rows(df))[0][2] == page_rows(html)[0]


def test_pages_with_comments_layout_tables_and_entities(spark):
    # Made-up pages: a rate table in a comment, one inside a layout table, and references that look like others.
    table = '<table class="table table-responsive"><tbody><tr><td>USD</td><td>caf&eacute; &#38;lt; &amp;amp; &nosuch;</td></tr></tbody></table>'
    pages = [f"<!-- {table} --><p>none</p>", f"<table><tbody><tr><td>{table}</td></tr></tbody></table>", f"<!-- > {table} -->{table}"]
    df = spark.createDataFrame(list(enumerate(pages)), "snapshot_id int, html string")
    cells = ["USD", "café &lt; &amp; &nosuch;"]
    assert sorted((r.snapshot_id, r.cells) for r in rates.html_rate_rows(df).collect()) == [(1, cells), (2, cells)]


def test_api_response_must_be_one_value(spark):
    # Made-up responses.
    good = '{"rates":{"VND":25000}}'
    df = spark.createDataFrame([(0, good), (1, good + " tail"), (2, good + good), (3, good + "," + good), (4, good.replace('"', "'"))], "snapshot_id int, api_json string")
    assert dict(rates.rate_from_json(df).collect()) == {0: 25000.0, 1: None, 2: None, 3: None, 4: None}


def test_rows_of_careless_pages(spark):
    # Made-up pages: tables inside cells, left-out end tags, a tag's end inside an attribute, a header row.
    rate, other = '<table class="table table-responsive"><tbody>', '<table class="note"><tbody>'
    pages = {
        f"{rate}<tr><td>USD</td><td>{other}<tr><td> a </td><td>b</td></tr></tbody></table></td><td>3</td></tr><tr><td>EUR</td></tr></tbody></table>": [["USD", "ab", "3"], ["EUR"]],
        f"{rate}<tr><td>x {rate}<tr><td>in</td></tr></tbody></table> y</td></tr></tbody></table>": [["xiny"], ["in"]],
        f"{rate}<tr><td>USD<td>1<tr><td>EUR<td>2</table><table><tr><td>no</table>": [["USD", "1"], ["EUR", "2"]],
        f'{rate}<tr><td title="a>b">USD</td><th>h</th><td>1 < 2</td></tr></tbody></table>': [["USD", "1 < 2"]],
        f"{rate.replace('tbody', 'thead')}<tr><td>Code</td></tr><tbody><tr></tr><tr><td></td></tr></tbody></table>": [[], [""]],
        f"{rate}<tr><td>USD</td><td>cut off": [["USD", "cut off"]],
        "</table></td><td>5</td>": [],
        "": [],
    }
    df = spark.createDataFrame(list(enumerate(pages)), "snapshot_id int, html string")
    got = {i: [] for i in range(len(pages))}
    for r in rates.html_rate_rows(df).orderBy("snapshot_id", "row_no").collect():
        got[r.snapshot_id].append(r.cells)
    assert list(got.values()) == list(pages.values())
