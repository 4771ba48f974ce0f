"""Pure-Python reference implementations of the HTML and text report jobs, using ``html.parser``."""

import datetime as dt
import math
import re
from collections import Counter, namedtuple
from html.parser import HTMLParser
from operator import itemgetter

from tests.support.compare import run_sql_definition, plain
from tests.support.plain_archives import as_float, group_by, parse_timestamp, number
from tests.support.tables import read_rows

Cell = namedtuple("Cell", "tag rows columns pieces")


class HtmlTableParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.tables, self.depth, self.cell = [], 0, None
        # Drop a truncated trailing tag, per the HTML standard; not every HTMLParser version does.
        self.feed(re.sub(r"</?[a-zA-Z][^>]*\Z", "", page))
        self.close()

    def handle_starttag(self, tag, attrs):
        self.depth += tag == "table"
        if tag == "br":
            self.handle_data(" ")
        elif self.depth == 1 and tag == "table":
            self.tables.append([])
        elif self.depth == 1 and tag == "tr":
            self.tables[-1].append([])
            self.cell = None
        elif self.depth == 1 and tag in ("td", "th"):
            spans = (int(dict(attrs).get(name, 1)) for name in ("rowspan", "colspan"))
            self.cell = Cell(tag, *spans, [])
            self.tables[-1][-1].append(self.cell)

    def handle_endtag(self, tag):
        if self.depth == 1 and tag in ("td", "th", "tr", "table"):
            self.cell = None
        self.depth -= tag == "table"

    def handle_data(self, data):
        if self.cell:
            self.cell.pieces.append(data)


def get_cell_text(cell):
    return " ".join("".join(cell.pieces).split()) or None


def grid(table):
    cell_texts = {}
    for row_idx, row in enumerate(table):
        col_idx = 0
        for cell in row:
            while (row_idx, col_idx) in cell_texts:
                col_idx += 1
            for row_offset in range(min(cell.rows, len(table) - row_idx)):
                for col_offset in range(cell.columns):
                    cell_texts.setdefault(
                        (row_idx + row_offset, col_idx + col_offset),
                        get_cell_text(cell),
                    )
    width = max((col_idx + 1 for _, col_idx in cell_texts), default=0)
    return [
        (
            {cell.tag for cell in row} == {"th"},
            [cell_texts.get((row_idx, col_idx)) for col_idx in range(width)],
        )
        for row_idx, row in enumerate(table)
    ]


def is_answered(fetch):
    return fetch["body"] is not None and fetch["http_status"] in range(200, 300)


def read_successful_fetches(data_dir, feed, table="html_payloads"):
    return [
        row
        for row in read_rows(data_dir, table)
        if row["feed"] == feed and is_answered(row)
    ]


def read_all_fetches(data_dir):
    payload_types = ("html", "json", "vix")
    return [
        row
        for payload_type in payload_types
        for row in read_rows(data_dir, f"{payload_type}_payloads")
    ]


def get_row_lineage(fetch, row_no):
    return fetch["payload_id"], row_no, fetch["market_id"], fetch["request_day"]


def whole(text):
    value = number((text or "").replace(",", ""))
    return None if value is None or "." in text else int(value)


def null_safe_subtract(left, right):
    return None if None in (left, right) else left - right


def over(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def gate(page):
    marker = {"fut_oi": "商品", "large_trader": "契約名稱"}[page["feed"]]
    body = page["body"] or ""
    if page["http_status"] not in range(200, 300):
        return "bad_status"
    if "日期" not in body or marker not in body:
        return "no_table"
    return "no_data" if "查無資料" in body else "ok"


def payload_gates(data_dir):
    for page in read_rows(data_dir, "html_payloads"):
        if page["feed"] in ("fut_oi", "large_trader"):
            yield *map(
                page.get, ["payload_id", "market_id", "feed", "request_day"]
            ), gate(page)


def fetch_manifest(data_dir):
    fetches = group_by(
        read_all_fetches(data_dir), itemgetter("market_id", "feed", "request_day")
    )
    latest_day = max(day for _, _, day in fetches)
    date_formats = {
        **dict.fromkeys(["fut_oi", "fut_oi_night", "large_trader"], "%Y/%m/%d"),
        **dict.fromkeys(["index_price", "index_total_return"], "%Y%m%d"),
        **{"inst_amount": "%Y%m%d", "foreign_stock": "%Y%m%d", "vix": "%Y%m"},
    }
    for market_id, feed in {request[:2] for request in fetches}:
        for day in (latest_day - dt.timedelta(days=offset) for offset in range(60)):
            attempts = fetches[market_id, feed, day]
            if not any(map(is_answered, attempts)):
                yield market_id, feed, day, day.strftime(
                    date_formats.get(feed, "")
                ) or None, len(attempts)


def html_table_rows(data_dir):
    for page in read_rows(data_dir, "html_payloads"):
        if page["http_status"] == 200:
            for table_no, table in enumerate(
                HtmlTableParser(page["body"] or "").tables, 1
            ):
                for row_no, row in enumerate(grid(table), 1):
                    yield page["payload_id"], table_no, row_no, *row


def parse_first_table_rows(data_dir, feed, width):
    for page in read_successful_fetches(data_dir, feed):
        tables = HtmlTableParser(page["body"]).tables
        if tables and (feed == "fut_oi_night" or gate(page) == "ok"):
            for row_no, (is_header, cells) in enumerate(grid(tables[0]), 1):
                if len(cells) == width and not is_header:
                    yield get_row_lineage(page, row_no), cells


def parse_investor_rows(data_dir, feed, width):
    for lineage, (_, product, investor, *cells) in parse_first_table_rows(
        data_dir, feed, width
    ):
        product = (product or "").replace("台", "臺")
        measures = [number((cell or "").replace(",", "")) for cell in cells]
        if product in ("臺股期貨", "小型臺指期貨", "微型臺指期貨"):
            yield *lineage, product, investor, *(
                x if x is None else int(x) for x in measures
            )


def open_interest_feed(data_dir):
    return parse_investor_rows(data_dir, "fut_oi", 15)


def night_trades_feed(data_dir):
    return parse_investor_rows(data_dir, "fut_oi_night", 9)


def large_trader_feed(data_dir):
    for lineage, cells in parse_first_table_rows(data_dir, "large_trader", 11):
        yield *lineage, *(cell and re.sub(r" ?[(].*?[)]", "", cell) for cell in cells)


def positions_by_investor(data_dir):
    for page in read_successful_fetches(data_dir, "positions"):
        for table in HtmlTableParser(page["body"]).tables:
            table_text = "|".join(
                get_cell_text(cell) or "" for row in table for cell in row
            )
            if "多空淨額" in table_text and "外資" in table_text:
                rows = [
                    [get_cell_text(cell) for cell in row if cell.tag == "td"]
                    for row in table
                ]
                parsed_rows = [
                    (*get_row_lineage(page, row_no), cells[0], *map(whole, cells[3:9]))
                    for row_no, cells in enumerate(rows, 1)
                    if row_no > 2 and len(cells) >= 9 and "臺股期貨" in (cells[0] or "")
                ]
                yield from (
                    [] if any(None in row for row in parsed_rows) else parsed_rows
                )
                break


def volatility_index_feed(data_dir):
    for fetch in read_successful_fetches(data_dir, "vix", "vix_payloads"):
        lines = [
            line.strip() for line in fetch["body"].decode("big5", "replace").split("\n")
        ]
        header = re.split("\t+", lines[0])
        rows = [dict(zip(header, re.split("\t+", line))) for line in lines[2:] if line]
        timestamps = [parse_timestamp(row.get("交易日期", ""), "0") for row in rows]
        if "臺指選擇權波動率指數" in header and all(timestamps):
            for row_no, (timestamp, row) in enumerate(zip(timestamps, rows), 1):
                value = as_float(number(row.get("臺指選擇權波動率指數")))
                yield fetch["payload_id"], row_no, fetch[
                    "market_id"
                ], timestamp.date(), value


def select_page_per_day(rows, id_selector):
    """For each market and day, yield the key, selected payload ID and its rows in page order."""
    for key, day_rows in group_by(rows, lambda row: row[2:4]).items():
        payload_id = id_selector(row[0] for row in day_rows)
        yield key, payload_id, [row[4:] for row in day_rows if row[0] == payload_id]


def get_earliest_documents(rows):
    return [
        (*key, payload_id, entries)
        for key, payload_id, entries in select_page_per_day(rows, min)
    ]


def get_latest_rows_by_label(rows):
    pages = select_page_per_day(rows, max)
    return {
        (*key, *x[:2]): x[2:]
        for key, _, rows in pages
        for x in rows
        if None not in x[:2]
    }


def update_large_trader_store(data_dir):
    return get_earliest_documents(large_trader_feed(data_dir))


def stream_open_interest_documents(data_dir):
    return get_earliest_documents(open_interest_feed(data_dir))


def update_open_interest_store(data_dir):
    stored_rows = list(map(plain, read_rows(data_dir, "oi_store")))
    existing_keys = {row[1:3] for row in stored_rows}
    yield from ((*row, False) for row in stored_rows)
    for market_id, day, _, entries in stream_open_interest_documents(data_dir):
        if (market_id, day) not in existing_keys:
            yield None, market_id, day, entries, True


def export_open_interest_documents(data_dir):
    stored_rows = sorted(map(plain, read_rows(data_dir, "oi_store")))
    return {row[1:3]: row[1:] for row in stored_rows if row[2]}.values()


def validate_open_interest_docs(data_dir):
    for *keys, day, entries in map(plain, read_rows(data_dir, "oi_store")):
        entries = [entry or (None,) * 14 for entry in entries or []]
        incomplete_count = sum(None in entry for entry in entries)
        unbalanced_count = sum(
            any(
                null_safe_subtract(
                    null_safe_subtract(entry[i], entry[i + 2]), entry[i + 4]
                )
                for i in (2, 3, 8, 9)
            )
            for entry in entries
        )
        checks = {"no_date": not day, "no_entries": not entries}
        checks |= {
            "incomplete": incomplete_count,
            "unbalanced": unbalanced_count,
            "valid": True,
        }
        yield *keys, day, len(entries), incomplete_count, unbalanced_count, next(
            filter(checks.get, checks)
        )


def append_open_interest_rows(data_dir):
    for key, rows in group_by(
        open_interest_feed(data_dir), lambda row: row[2:4]
    ).items():
        lots = [row[-2] for row in rows if row[-2] is not None]
        yield *key, len(rows), len({row[0] for row in rows}), (
            sum(lots) if lots else None
        )


def day_night_trades(data_dir):
    sessions = [
        get_latest_rows_by_label(feed(data_dir))
        for feed in (open_interest_feed, night_trades_feed)
    ]
    for key in {*sessions[0], *sessions[1]}:
        measures = [session.get(key, [None] * 6) for session in sessions]
        lots = [
            None if None in (row[0], row[2]) else row[0] + row[2] for row in measures
        ]
        yield *key, *lots, *(row[4] for row in measures), over(lots[1], lots[0])


def large_trader_concentration(data_dir):
    prev_net10 = {}
    for key, cells in sorted(
        get_latest_rows_by_label(large_trader_feed(data_dir)).items()
    ):
        buy5, buy10, sell5, sell10, market_oi = map(whole, cells[::2])
        net10 = null_safe_subtract(buy10, sell10)
        series_key = (key[0], *key[2:])
        yield *key, null_safe_subtract(buy5, sell5), net10, over(
            net10, market_oi
        ), null_safe_subtract(net10, prev_net10.get(series_key))
        prev_net10[series_key] = net10


def get_latest_daily_values(rows, place):
    return {row[2:4]: row[place] for row in sorted(rows, key=lambda row: row[:2])}


def read_amount_rows(data_dir):
    rows = sorted(run_sql_definition("institution_amount_feed", data_dir).fetchall())
    return [
        (payload_id, (row_no, field_no), *rest)
        for payload_id, row_no, field_no, *rest in rows
    ]


def institution_daily_amounts(data_dir):
    for key, _, rows in select_page_per_day(read_amount_rows(data_dir), max):
        for institution, cells in group_by(rows, lambda row: row[0]).items():
            amounts_by_field = {field: amount for _, field, amount in cells}
            bought, sold, net = map(
                amounts_by_field.get, ["買進金額", "賣出金額", "買賣差額"]
            )
            discrepancy = null_safe_subtract(null_safe_subtract(bought, sold), net)
            yield *key, institution, bought, sold, net, (
                None if discrepancy is None else discrepancy == 0
            )


def daily_market_sheet(data_dir):
    ratios = run_sql_definition("put_call_feed", data_dir).fetchall()
    metrics = [
        get_latest_daily_values(
            run_sql_definition("index_price_feed", data_dir).fetchall(), -1
        ),
        get_latest_daily_values(
            run_sql_definition("total_return_feed", data_dir).fetchall(), -1
        ),
        get_latest_daily_values(volatility_index_feed(data_dir), -1),
        get_latest_daily_values(
            [(*x[:3], dt.date.fromisoformat(x[3]), x[4]) for x in ratios], -1
        ),
        get_latest_daily_values(
            [x for x in open_interest_feed(data_dir) if x[4:6] == ("臺股期貨", "外資")],
            -2,
        ),
        get_latest_daily_values(
            [x for x in read_amount_rows(data_dir) if x[4:6] == ("外資", "買賣差額")],
            -1,
        ),
    ]
    for key in {
        (fetch["market_id"], fetch["request_day"])
        for fetch in read_all_fetches(data_dir)
    }:
        yield *key, *(metric.get(key) for metric in metrics)


def implied_vs_realized_volatility(data_dir):
    closes = group_by(
        sorted(run_sql_definition("index_closes", data_dir).fetchall()),
        lambda row: row[0],
    )
    for (market_id, day), vix in get_latest_daily_values(
        volatility_index_feed(data_dir), -1
    ).items():
        history = [row for row in closes[market_id] if row[1] <= day]
        squared_returns = [row[3] ** 2 for row in history[1:][-20:]]
        realized = (
            100 * math.sqrt(252 * sum(squared_returns) / 20)
            if len(squared_returns) == 20
            else None
        )
        if vix is not None:
            yield market_id, day, vix, (
                history[-1][1] if history else None
            ), realized, over(vix, realized)


def daily_update_run(data_dir):
    fetches = sorted(read_all_fetches(data_dir), key=lambda fetch: fetch["payload_id"])
    feeds_by_store = {
        "index_store": {
            "index_price": run_sql_definition("index_price_feed", data_dir).fetchall(),
            "index_total_return": run_sql_definition(
                "total_return_feed", data_dir
            ).fetchall(),
        },
        "oi_store": {"fut_oi": open_interest_feed(data_dir)},
    }
    for store, feeds in feeds_by_store.items():
        rows_by_payload = group_by(
            (row for rows in feeds.values() for row in rows), lambda row: row[0]
        )
        existing_keys = {
            (row["market_id"], row["trade_day"]) for row in read_rows(data_dir, store)
        }
        store_fetches = [fetch for fetch in fetches if fetch["feed"] in feeds]
        for market_id, payloads in group_by(
            store_fetches, lambda fetch: fetch["market_id"]
        ).items():
            valid_payloads, incoming_keys = [
                fetch for fetch in payloads if rows_by_payload[fetch["payload_id"]]
            ], set()
            for day_fetches in group_by(
                valid_payloads, lambda fetch: fetch["request_day"]
            ).values():
                first_ids = {
                    fetch["feed"]: fetch["payload_id"]
                    for fetch in reversed(day_fetches)
                }
                if len(first_ids) == len(feeds):
                    incoming_keys |= {
                        row[2:4]
                        for payload_id in first_ids.values()
                        for row in rows_by_payload[payload_id]
                    }
            match_counts = Counter(key in existing_keys for key in incoming_keys)
            day_counts = len(incoming_keys), match_counts[False], match_counts[True]
            yield store, market_id, len(payloads), len(payloads) - len(
                valid_payloads
            ), *day_counts


def read_dated_rows_by_feed(data_dir):
    """Return each feed's rows as tuples of payload ID, row number, market ID, date and values."""
    ratios = run_sql_definition("put_call_feed", data_dir).fetchall()
    return {
        "fut_oi": open_interest_feed(data_dir),
        "fut_oi_night": night_trades_feed(data_dir),
        "large_trader": large_trader_feed(data_dir),
        "positions": positions_by_investor(data_dir),
        "index_price": run_sql_definition("index_price_feed", data_dir).fetchall(),
        "index_total_return": run_sql_definition(
            "total_return_feed", data_dir
        ).fetchall(),
        "inst_amount": read_amount_rows(data_dir),
        "foreign_stock": run_sql_definition("foreign_stock_feed", data_dir).fetchall(),
        "put_call": [(*x[:3], dt.date.fromisoformat(x[3]), x[4]) for x in ratios],
        "vix": volatility_index_feed(data_dir),
    }


def read_feed_fetches(data_dir, feed):
    if feed == "vix":
        return read_rows(data_dir, "vix_payloads")
    fetches = read_rows(data_dir, "html_payloads") + read_rows(
        data_dir, "json_payloads"
    )
    return [fetch for fetch in fetches if fetch["feed"] == feed]


def load_feeds_by_day(data_dir):
    for feed, rows in read_dated_rows_by_feed(data_dir).items():
        rows_by_payload = group_by(rows, itemgetter(0))
        requests = group_by(
            read_feed_fetches(data_dir, feed), itemgetter("market_id", "request_day")
        )
        for request, fetches in requests.items():
            request_rows = [
                row for fetch in fetches for row in rows_by_payload[fetch["payload_id"]]
            ]
            latest_day = max((row[3] for row in request_rows), default=None)
            yield feed, *request, len(fetches), len(
                {row[0] for row in request_rows}
            ), len(request_rows), latest_day


def bars_with_known_reports(data_dir):
    rows_by_feed = read_dated_rows_by_feed(data_dir)
    metrics = []
    rows_by_feed["fut_oi"] = [
        x[:-1] for x in rows_by_feed["fut_oi"] if x[4:6] == ("臺股期貨", "外資")
    ]
    for feed in ("fut_oi", "vix", "put_call"):
        fetch_times = {
            fetch["payload_id"]: fetch["fetched_at"]
            for fetch in read_feed_fetches(data_dir, feed)
        }
        versions = [
            (x[2], x[3], fetch_times[x[0]], x[0], x[1], x[-1])
            for x in rows_by_feed[feed]
        ]
        metrics.append(group_by(sorted(versions, reverse=True), itemgetter(0)))
    market_by_product = {
        row["product"]: row["market_id"] for row in read_rows(data_dir, "products")
    }
    bars = run_sql_definition("front_month_bars", data_dir).select(
        "product, file_day, bar_end, close_price"
    )
    for bar in bars.fetchall():
        market_id, asof_values = market_by_product.get(bar[0]), []
        for metric in metrics:
            asof_values += next(
                ((x[1], x[-1]) for x in metric[market_id] if x[2] < bar[2]),
                (None, None),
            )
        yield *bar, market_id, *asof_values
