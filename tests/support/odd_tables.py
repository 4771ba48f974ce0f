"""Generate a full set of small input tables with frequent edge cases and skewed keys.

All data is synthetic, including the corrupted pages and archives.
"""

import datetime as dt
import json
import random

from tests.support.tables import (
    CSV_HEADER,
    IDEOGRAPHIC_SPACE,
    archive,
    make_timestamp,
    day,
    document,
    entry,
    envelope,
    make_html_table,
    index_day,
    page,
    make_payload,
    make_tick,
)

INVALID_NUMBERS = [
    "",
    "-",
    "--",
    "NaN",
    "1e3",
    "１２",
    "1.",
    ".5",
    "1 2",
    "1234567890123456",
]
EDGE_CASE_NUMBERS = [
    " 7 ",
    "+7",
    "-7",
    "0",
    "007",
    "7.50",
    "-0.5",
    f"7{IDEOGRAPHIC_SPACE}",
    "\xa07",
]


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def all(self):
        return {
            "ticks": self.ticks(),
            "tick_archives": [self.archive() for _ in range(60)],
            "html_payloads": [self.fetched(self.page()) for _ in range(160)],
            "json_payloads": [self.fetched(self.answer()) for _ in range(400)],
            "vix_payloads": [self.fetched(self.volatility_file()) for _ in range(40)],
            "index_store": self.index_store(),
            "oi_store": self.oi_store(),
            "foreign_flows": [self.flow() for _ in range(1500)],
            "products": [
                {"product": "TX", "market_id": 1, "point_value": 200},
                {"product": "MTX", "market_id": 2, "point_value": None},
                {"product": "QA", "market_id": None, "point_value": 10},
                {"product": "IDLE", "market_id": 9, "point_value": 10},
            ],
            "trading_calendar": [
                {"calendar_day": day(offset), "is_trading": day(offset).weekday() < 5}
                for offset in range(-90, 3)
            ],
        }

    def mostly(self, default, *edge_cases, share=0.05):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def figure(self, share=0.05):
        default = f"{self.random.choice([1200, 1200, -35, 1234567]):,}"
        return self.mostly(default, *EDGE_CASE_NUMBERS, *INVALID_NUMBERS, share=share)

    def line(self, product, offset, time, base_price):
        month = (
            ["202410", "202411", "202410", "202412"][offset]
            if product != "MTX"
            else "202411"
        )
        expiry = self.mostly(
            month, "202411", "202412", "202410W4", "202411/ 202412", share=0.25
        )
        price = f"{base_price + int(expiry[5]) + self.random.choice([0, 0, 1, 2.5])}"
        return make_tick(
            self.mostly(
                str(int(f"{time:%H%M%S}")), None, "", "240000", "90060", "0900000"
            ),
            self.mostly(
                price, None, "23538.00", "235380", *EDGE_CASE_NUMBERS, *INVALID_NUMBERS
            ),
            file_day=day(offset * 5),
            trade_date=self.mostly(
                f"{time:%Y%m%d} ", None, "20240230", "2024/10/22", "00001022"
            ),
            product=self.mostly(
                f"{product}  ", None, " ", product.lower(), f"\t{product}\xa0"
            ),
            expiry=self.mostly(
                expiry, None, "", "1/2/3", "/", "20241", f"{expiry}{IDEOGRAPHIC_SPACE}"
            ),
            quantity=self.mostly(
                "14", None, "0", "-2", "1200", "1234567890", " 4", share=0.2
            ),
            received_at=time
            + dt.timedelta(seconds=self.mostly(1, 60, 60.001, 9 * 86400)),
        )

    def ticks(self):
        rows, base_price = [], 23530
        for offset, start in enumerate(["08:30", "23:45", "13:30", "02:00"]):
            for minute in range(30):
                base_price += self.random.randint(-15, 15)
                for product in ["TX"] * 4 + ["MTX", "QA", "QB"] * 2:
                    seconds = (
                        60 * minute
                        + 400 * (minute > 24)
                        + self.random.choice([0, 30, 59])
                    )
                    time = make_timestamp(start, offset * 5) + dt.timedelta(
                        seconds=seconds
                    )
                    rows.append(self.line(product, offset, time, base_price))
        same_second_rows = [
            self.line("TX", 0, make_timestamp("08:45"), base_price + n % 40)
            for n in range(600)
        ]
        rows += [*same_second_rows, make_tick(price=" 23538.0", expiry="202410")]
        self.random.shuffle(rows)
        ids = [-(2**63), 2**63 - 1, *range(-100, 3 * len(rows), 3)]
        ticks = [{"tick_id": tick_id, **row} for tick_id, row in zip(ids, rows)]
        return ticks + self.random.sample(ticks, 50) + [ticks[7]] * 900

    def archive(self):
        offset = self.random.randrange(4)
        fields = CSV_HEADER.split(",")
        feed, member = self.mostly(
            ("ticks_csv", "a.CSV"), ("ticks_rpt", "a.rpt"), share=0.3
        )
        column_order = self.mostly(
            range(6), [4, 3, 2, 1, 0], [1, 2, 3, 4, 5], share=0.2
        )
        columns = ["trade_date", "product", "expiry", "trade_time", "price", "quantity"]
        lines = []
        for _ in range(self.random.randrange(25)):
            time = make_timestamp("23:57") + dt.timedelta(
                seconds=self.random.randrange(0, 300, 20)
            )
            tick = self.line(
                self.mostly("TX", "MTX", share=0.3), offset, time, 23500.005
            )
            text = ",".join(tick[columns[i]] or "" for i in column_order).replace(
                "\xa0", " "
            )
            lines.append(
                self.mostly(
                    text, "", IDEOGRAPHIC_SPACE, text[:20], text + ",x,y", share=0.1
                )
            )
        payload = archive(
            *lines,
            header=",".join(fields[i] for i in column_order),
            member=self.mostly(member, "a.txt"),
            encoding=self.mostly("big5", "utf-8", "utf-8-sig", "utf-16", share=0.3),
            feed=feed,
            file_day=day(-15 * offset),
            file_path=f"{feed}/{offset}/{self.random.randrange(8)}",
        )
        return self.damaged(payload)

    def damaged(self, payload):
        body = payload["body"]
        truncated = body[: self.random.randrange(len(body))]
        return {
            **payload,
            "http_status": self.mostly(200, None, 203, 299, 300, 503, share=0.1),
            "fetched_at": make_timestamp("18:00", self.random.randint(-30, 10)),
            "body": self.mostly(body, None, body[:0], truncated, truncated, share=0.1),
        }

    def fetched(self, payload):
        request = {
            "market_id": self.random.choice([1, 1, 2, 3]),
            "request_day": day(self.mostly(self.random.randint(-2, 2), -70)),
        }
        return self.damaged(payload) | request

    def page(self):
        feed, num_measures = self.random.choice(
            [("fut_oi", 12), ("fut_oi_night", 6), ("large_trader", 9), ("positions", 6)]
        )
        rows = []
        for _ in range(self.random.randrange(7)):
            product = self.random.choice(
                ["臺股期貨", "臺股期貨", "微型台指期貨", "電子期貨", ""]
            )
            investor = self.random.choice(["外資", "外資&nbsp;", "<b>投</b>信", ""])
            cells = [self.figure(share=0.03) for _ in range(num_measures)]
            if feed == "large_trader":
                suffixes = [
                    "<br>(1)",
                    f"{IDEOGRAPHIC_SPACE}(1) (2)",
                    "",
                    " (1",
                    "（1）",
                ]
                row = [
                    cell + self.mostly(*suffixes, share=0.2)
                    for cell in [product, investor, *cells]
                ]
            else:
                row = (
                    [product, "多空淨額", investor]
                    if feed == "positions"
                    else [1, product, investor]
                )
                row += cells
            rows.append(self.mostly(row, row[:-2], [*row, 1], []))
        payload = page(feed, *rows)
        body = payload["body"]
        variants = [
            body + "查無資料",
            body.replace("日期", ""),
            body.replace("</td>", "").replace("</tr>", "").replace("<td", "<TD"),
            body.replace("<td>", "<th>", num_measures + 3),
            body.replace("<td>", "<td rowspan=2>", 1),
            f"<!-- {make_html_table([1])} -->{body}",
            make_html_table(["外資"]) + body,
        ]
        return payload | {"body": self.mostly(body, *variants, share=0.3)}

    def answer(self):
        feed = self.random.choice(
            [
                "index_price",
                "index_total_return",
                "inst_amount",
                "foreign_stock",
                "put_call",
            ]
        )
        num_rows = self.random.randrange(5)
        if feed == "put_call":
            series = self.mostly(
                {"data": [self.point() for _ in range(num_rows)]}, [], {"data": {}}
            )
            return make_payload(
                feed, json.dumps({"other": {"data": [1]}, "put_call_options": series})
            )
        amount_fields = self.random.sample(
            ["買進金額", "賣出金額", "買賣差額", "買賣差額"], 3
        )
        fields = {
            "index_price": ["日期", "開", "高", "低", "收"],
            "index_total_return": ["日期", "收"],
            "inst_amount": ["單位名稱", *amount_fields],
            "foreign_stock": ["", "代號", "名稱", "買", "賣", "淨", "買"],
        }[feed]
        rows = []
        for _ in range(num_rows):
            date = day(self.random.choice([-45, -2, -1, 0, 1, 2, 12]))
            label = self.mostly(
                f" 113/{date.month}/{date.day:02}", "113/2/30", "113-1-1", None
            )
            if not feed.startswith("index"):
                label = self.random.choice(
                    ["外資", "外資", "合計", "*", " *", "a,b", None]
                )
            row = [
                label,
                *(self.mostly(self.figure(), None, 12, share=0.03) for _ in fields[1:]),
            ]
            rows.append(self.mostly(row, row[:-1], [*row, "1"], [], None, "text"))
        payload = envelope(
            feed, *rows, fields=self.mostly(fields, None, fields[1:], "x", [None])
        )
        return payload | {
            "body": self.mostly(
                payload["body"], payload["body"] + "}", f"[{payload['body']}]"
            )
        }

    def point(self):
        epoch_ms = (
            day(self.random.randint(-2, 2)) - dt.date(1970, 1, 1)
        ).days * 86_400_000
        x = self.mostly(epoch_ms, epoch_ms - 0.5, "1", None, -1, 1e18, True, share=0.3)
        y = self.mostly(round(self.random.random(), 2), 1, "0.5", None, [1], share=0.3)
        return self.mostly({"x": x, "y": y}, None, 3, [x, y], {"x": x}, share=0.2)

    def volatility_file(self):
        columns = ["交易日期", "時刻", "臺指選擇權波動率指數"]
        lines = [
            "\t".join(self.mostly(columns, columns[:2], columns[::2], share=0.2)),
            "----",
        ]
        for _ in range(self.random.randrange(5)):
            date = self.mostly(
                f"{day(self.random.choice([-200, -70, -1, 0, 2])):%Y%m%d}", "2024"
            )
            value = self.mostly(
                f"{self.random.uniform(10, 30):.2f}", "-", "", share=0.2
            )
            lines.append(self.mostly(f"\t{date}\t\t\t1345\t{value} ", "", " "))
        line_ending = self.random.choice(["\n", "\r\n"])
        return make_payload(
            "vix", line_ending.join(lines).encode("big5").replace(b"1345", b"\xff")
        )

    def index_store(self):
        rows = []
        for market_id, num_days in [(1, 100), (2, 100), (3, 30), (4, 3)]:
            close = 1000.0
            for offset in range(-num_days, 1):
                close *= 1 + self.random.gauss(0, 0.03 if offset % 40 < 10 else 0.005)
                for _ in range(self.mostly(1, 0, 2, 3, share=0.2)):
                    invalid_values = (None, 0.0, -1.0, float("nan"), float("inf"))
                    row = index_day(
                        self.mostly(offset, None), round(close), market_id=market_id
                    )
                    column = self.random.choice(list(row)[2:])
                    rows.append(
                        row
                        | {column: self.mostly(row[column], *invalid_values, share=0.3)}
                    )
        rows += [index_day(-5, 990.0 + i % 2) for i in range(120)]
        self.random.shuffle(rows)
        return rows

    def oi_store(self):
        rows = []
        for _ in range(200):
            entries = []
            for _ in range(self.random.randrange(6)):
                record = entry(
                    self.random.choice(
                        [*["臺股期貨"] * 2, "台股期貨", "微型臺指期貨", "他", None]
                    ),
                    self.random.choice(
                        ["外資", "外資", "外資", "投信", "自營商", "他", None]
                    ),
                    long=self.random.randrange(999),
                )
                measure = self.random.choice(list(record)[2:])
                entries.append(
                    self.mostly(
                        record, None, record | {measure: None}, record | {measure: -1}
                    )
                )
            offset = self.mostly(self.random.randint(-95, 0), None)
            market_id = self.random.choice([1, 1, 1, 2])
            rows.append(
                document(offset, self.mostly(entries, None), market_id=market_id)
            )
        return rows

    def flow(self):
        stock_code = self.random.randrange(25)
        net_shares = f"{self.random.choice([1, 1, 2, 3]) * (1000 if stock_code % 4 else -1000):,}"
        return {
            "market_id": self.random.choice([1, 1, 2]),
            "trade_day": day(self.random.randint(-10, 4)),
            "block_mark": self.mostly("", "*", "* ", None, share=0.3),
            "stock_code": self.mostly(
                f"{stock_code:04} ", None, IDEOGRAPHIC_SPACE, f"{stock_code}"
            ),
            "net_shares": self.mostly(
                net_shares, None, *EDGE_CASE_NUMBERS, *INVALID_NUMBERS, share=0.1
            ),
        }
