"""Builders for small input tables. All rows, pages and values are synthetic test data."""

import datetime as dt
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom.market import INDEX_VALUES, MEASURES
from tapeloom.sources.tables import SCHEMAS

DAY = dt.date(2024, 10, 22)
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
CSV_HEADER = "成交日期,商品代號,到期月份(週別),成交時間,成交價格,成交數量"


def day(offset):
    return DAY + dt.timedelta(days=offset)


def make_timestamp(time_of_day, offset=0):
    return dt.datetime.combine(day(offset), dt.time.fromisoformat(time_of_day))


def write_rows(path, table, rows):
    """Write input table rows to Parquet, defaulting missing IDs to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    rows = [{schema.names[0]: row_no, **row} for row_no, row in enumerate(rows, 1)]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables, leaving unspecified ones empty, and return the directory path."""
    for table in SCHEMAS:
        write_rows(Path(data_dir, f"{table}.parquet"), table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def make_tick(time="90000", price="100", **others):
    return {
        "file_day": DAY,
        "trade_date": f"{DAY:%Y%m%d}",
        "product": "TX     ",
        "expiry": "202411     ",
        "trade_time": time,
        "price": price,
        "quantity": "2",
        "received_at": make_timestamp("09:00"),
        **others,
    }


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(*lines, header=CSV_HEADER, member="Daily.csv", encoding="big5", **others):
    return {
        "feed": "ticks_csv",
        "file_day": DAY,
        "file_path": "Daily.zip",
        "http_status": 200,
        "fetched_at": make_timestamp("18:00"),
        "body": make_zip({member: "\r\n".join([header, *lines]).encode(encoding)}),
        **others,
    }


def make_payload(feed, body, **others):
    return {
        "market_id": 1,
        "feed": feed,
        "request_day": DAY,
        "file_path": feed,
        "http_status": 200,
        "fetched_at": make_timestamp("18:00"),
        "body": body,
        **others,
    }


def make_html_table(*rows):
    html_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in html_rows) + "</table>"


def page(feed, *rows, **others):
    return make_payload(
        feed, f"<p>日期 商品 契約名稱</p>{make_html_table(*rows)}", **others
    )


def make_open_interest_row(product="臺股期貨", investor="外資", figure=1):
    return [1, product, investor, *[figure] * len(MEASURES)]


def envelope(feed, *rows, fields=None, **others):
    return make_payload(feed, json.dumps({"fields": fields, "data": rows}), **others)


def make_index_payload(feed, closes_by_offset, **others):
    """Build a price or total return index payload from closing values keyed by day offset."""
    num_values = 4 if feed == "index_price" else 1
    rows = (
        [f"113/{day(offset):%m/%d}", *[close] * num_values]
        for offset, close in closes_by_offset.items()
    )
    return envelope(feed, *rows, **others)


def index_day(offset, close, **others):
    trade_day = None if offset is None else day(offset)
    return {
        "market_id": 1,
        "trade_day": trade_day,
        **dict.fromkeys(INDEX_VALUES, close),
        **others,
    }


def entry(product="臺股期貨", investor="外資", long=5, short=2, **others):
    values_by_side = {"long": long, "short": short, "net": long - short}
    measures = {name: values_by_side[name.partition("_")[0]] for name in MEASURES}
    return {"product": product, "investor": investor, **measures, **others}


def document(offset, contracts, **others):
    trade_day = None if offset is None else day(offset)
    return {"market_id": 1, "trade_day": trade_day, "contracts": contracts, **others}
