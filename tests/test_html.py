"""Tests for HTML table parsing, using synthetic valid and malformed pages."""

import pytest
from pyspark.sql import functions as F

from tapeloom.sources.html import extract_table_grids
from tests.support.compare import create_dataframe

CASES = {
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan='2'>b<tr><td>c<tr><td>d</table>",
        [[["a", "b", "b"], ["a", "c", None], ["d", None, None]]],
    ),
    "rowspan past the end keeps its column": (
        '<TABLE><TR><TD>a<TD>b<TD ROWSPAN="99">c<TR><TD>d</TABLE>',
        [[["a", "b", "c"], ["d", None, "c"]]],
    ),
    "meaningless spans": (
        '<table><tr><td colspan=0>a<td colspan=x>b<td title="colspan=3" data-colspan=2>c</table>',
        [[["a", "b", "c"]]],
    ),
    "great spans": (
        f"<table><td colspan=1500 rowspan={'9' * 5000}>a",
        [[["a"] * 1500]],
    ),
    "cell text": (
        "<table><tr><td> &#33274;<b>股</b>&nbsp;\n x<BR/>y </td>stray<td> </td><td>1 < 2 &lt;td>",
        [[["臺股 x y", None, "1 < 2 <td>"]]],
    ),
    "markup in attributes": (
        "<table><td title='a>b'><a href=\"<td>\">c</a></table>",
        [[["c"]]],
    ),
    "comments and scripts": (
        "<!-- <table><td>x --><script>'<table><td>y'</script><table><td>a<!-- <td> -->b</table>",
        [[["ab"]]],
    ),
    "table in a cell": (
        "<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table><table><td>f</table>",
        [[["abcd", "e"]], [["f"]]],
    ),
    "sections and caption": (
        "<table><caption>x</caption><thead><td>a<tbody><td>b</tbody><tr></tr></table>",
        [[["a"], ["b"], [None]]],
    ),
    "unclosed table": ("<table><tr><td>a</td></tr><table><td>b", [[["a"]], [["b"]]]),
    "cut inside a tag": ('<table><tr><td>a<td>b</td><td class="x', [[["a", "b"]]]),
    "empty table": ("<table></table><table><td>a</table>", [[], [["a"]]]),
    "no table": ("<p>a</p><td>b</td></table>", []),
    "no page": (None, []),
}


@pytest.fixture(scope="module")
def grids(spark):
    pages_df = create_dataframe(
        spark, name=list(CASES), page=[page for page, _ in CASES.values()]
    )
    return dict(pages_df.select("name", extract_table_grids("page")).collect())


@pytest.mark.parametrize("name", CASES)
def test_extracts_table_grids(grids, name):
    assert [[row.cells for row in table] for table in grids[name]] == CASES[name][1]


def test_header_row_requires_all_th_cells_ignoring_inherited_rowspans(spark):
    page = "<table><tr><th>a<td rowspan=2>b<tr><th rowspan=2>c<tr></table>"
    (table,) = spark.range(1).select(extract_table_grids(F.lit(page))).first()[0]
    assert [row.is_header for row in table] == [False, True, False]
