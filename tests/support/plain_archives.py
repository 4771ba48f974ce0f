"""Pure-Python, row-by-row reference implementations of the archive jobs."""

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.support.tables import CSV_HEADER, read_rows

MINUTE = dt.timedelta(minutes=1)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def number(text):
    text = (text or "").strip()
    return Decimal(text) if re.fullmatch(r"[+-]?[0-9]{1,15}(\.[0-9]+)?", text) else None


def as_float(value):
    return None if value is None else float(value)


def parse_timestamp(date, time):
    if not (re.fullmatch("[0-9]{8}", date) and re.fullmatch("[0-9]{1,6}", time)):
        return None
    digits = date + time.zfill(6)
    try:
        return dt.datetime(int(digits[:4]), *map(int, re.findall("..", digits[4:])))
    except ValueError:
        return None


def read_archive(archive):
    """Parse an archive and return its status, ZIP member name, encoding and parsed lines."""
    if archive["body"] is None or archive["http_status"] not in range(200, 300):
        return "unanswered", None, None, None
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["body"]))
        members = {name: zip_file.read(name) for name in zip_file.namelist()}
    except zipfile.BadZipFile:
        return "bad_zip", None, None, None
    is_rpt = archive["feed"] == "ticks_rpt"
    member_names = [
        name for name in members if name.lower().endswith(".rpt" if is_rpt else ".csv")
    ]
    if not member_names:
        return "no_member", None, None, None
    for encoding in ("utf-8", "big5"):
        try:
            text = (
                members[member_names[0]]
                .decode(encoding)
                .removeprefix("\N{BYTE ORDER MARK}")
            )
            break
        except UnicodeDecodeError:
            pass
    else:
        return "bad_encoding", member_names[0], None, None
    rows = [
        [cell.strip() for cell in line.split(",")]
        for line in text.split("\n")
        if line.strip()
    ]
    expected_columns = CSV_HEADER.split(",")
    header = expected_columns if is_rpt else rows[0]
    if not set(expected_columns[:5]) <= set(header):
        return "bad_header", member_names[0], encoding, None
    lines = []
    for line_no, row in enumerate(rows[1:], 1):
        cells = dict(zip(header, row))
        date, product, expiry, time, price, lots = (
            cells.get(name, "") for name in expected_columns
        )
        parsed = {
            "line_no": line_no,
            "product": product,
            "expiry": expiry,
            "time": parse_timestamp(date, time),
            "price": number(price),
            "volume": int(lots) if re.fullmatch("[0-9]{1,9}", lots) else 0,
        }
        lines.append(archive | parsed)
    return "ok", member_names[0], encoding, lines


def archives(data_dir, *feeds):
    rows = sorted(
        read_rows(data_dir, "tick_archives"), key=lambda row: row["archive_id"]
    )
    return [row for row in rows if row["feed"] in feeds]


def main_future_lines_by_day(data_dir, feed):
    lines = [
        line
        for archive in archives(data_dir, feed)
        for line in read_archive(archive)[3] or []
    ]
    tx_lines = [line for line in lines if line["product"] == "TX"]
    return group_by(tx_lines, lambda line: line["file_day"]).items()


def minute_of(line):
    return line["time"].replace(second=0)


def compute_ohlc(lines):
    prices = [line["price"] for line in lines if line["price"] is not None]
    return [prices[0], max(prices), min(prices), prices[-1]] if prices else [None] * 4


def archive_inventory(data_dir):
    for archive in archives(data_dir, "ticks_csv", "ticks_rpt"):
        *metadata, lines = read_archive(archive)
        line_count = None if lines is None else len(lines)
        yield archive["archive_id"], archive["feed"], archive[
            "file_day"
        ], *metadata, line_count


def tick_archive_bars(data_dir):
    for file_day, lines in main_future_lines_by_day(data_dir, "ticks_csv"):
        months = [
            line["expiry"] for line in lines if re.fullmatch("[0-9]{6}", line["expiry"])
        ]
        front_month = min(months, default=None)
        valid_ticks = [
            x
            for x in lines
            if x["expiry"] == front_month and x["time"] and x["price"] is not None
        ]
        for minute, trades in group_by(
            sorted(valid_ticks, key=lambda x: x["time"]), minute_of
        ).items():
            ohlc = compute_ohlc(trades)
            rounded = [
                str(price.quantize(Decimal("0.01"), ROUND_HALF_UP)) for price in ohlc
            ]
            csv_line = ",".join([f"{minute + MINUTE:%Y-%m-%d,%H:%M:%S}", *rounded])
            yield file_day, minute + MINUTE, front_month, *map(float, ohlc), csv_line


def stream_archive_bars(data_dir):
    return [bar[:-1] for bar in tick_archive_bars(data_dir)]


def tick_backfill_resume(data_dir):
    archives_by_day = group_by(
        archives(data_dir, "ticks_csv"), lambda archive: archive["file_day"]
    )
    bars_by_day = group_by(tick_archive_bars(data_dir), lambda bar: bar[0])
    latest_day = max(archives_by_day)
    for day in (latest_day - dt.timedelta(days=offset) for offset in range(60)):
        readable_count = sum(
            read_archive(archive)[0] == "ok" for archive in archives_by_day[day]
        )
        counts = [len(archives_by_day[day]), readable_count, len(bars_by_day[day])]
        status = ["missing", "failed", "empty", "written"][sum(map(bool, counts))]
        yield day, f"Daily_{day:%Y_%m_%d}.zip", status, *counts


def rpt_archive_bars(data_dir):
    for file_day, lines in main_future_lines_by_day(data_dir, "ticks_rpt"):
        for minute, trades in group_by(
            [line for line in lines if line["time"]], minute_of
        ).items():
            labels = f"{minute:%Y/%m/%d}", f"{minute:%H%M}"
            yield file_day, *labels, *map(as_float, compute_ohlc(trades))


def front_month_tick_export(data_dir):
    for file_day, lines in main_future_lines_by_day(data_dir, "ticks_csv"):
        nearest_expiry = min(
            (line["expiry"] for line in lines if line["expiry"]), default=None
        )
        for line in lines:
            if line["expiry"] == nearest_expiry and line["time"]:
                lineage = line["archive_id"], line["line_no"]
                yield *lineage, file_day, nearest_expiry, line["time"], as_float(
                    line["price"]
                )


def load_tick_archives(data_dir):
    latest_lines_by_path = {}
    for archive in archives(data_dir, "ticks_csv", "ticks_rpt"):
        if (lines := read_archive(archive)[3]) is not None:
            latest_lines_by_path[archive["file_path"]] = lines
    columns = ["archive_id", "line_no", "feed", "file_day", "product", "expiry", "time"]
    for line in (line for lines in latest_lines_by_path.values() for line in lines):
        if (
            line["product"]
            and line["expiry"]
            and line["time"]
            and line["price"] is not None
        ):
            yield *map(line.get, columns), float(line["price"]), line[
                "volume"
            ], "/" in line["expiry"]
