"""Strict type conversion and CSV parsing helpers."""

import csv
import io
import re
from collections.abc import Iterator
from datetime import date, datetime

# Exclude the four control characters that Python treats as whitespace but Unicode does not.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def to_time(text: str | None, form: str = "%Y-%m-%d %H:%M:%S") -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", form)
    except ValueError:
        return None
    # Not every platform pads a year below 1000 to four digits.
    return (
        parsed
        if parsed.strftime(form.replace("%Y", f"{parsed.year:04}")) == text
        else None
    )


def to_date(text: str | None) -> date | None:
    parsed = to_time(text, "%Y-%m-%d")
    return parsed and parsed.date()


def to_integer(text: str | None, bits: int = 32) -> int | None:
    if re.fullmatch("-?[0-9]+", text or "") and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    ):
        return int(text)
    return None


def to_decimal(text: str | None) -> float | None:
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


def parse_csv_line(line: str) -> list[str]:
    return next(csv.reader([line])) or [""]


def split_lines(text: str) -> list[str]:
    return [line.decode() for line in text.encode().splitlines()]


def parse_csv_records(text: str) -> Iterator[list[str]]:
    """Parse CSV text into records, skipping blank lines."""
    lines = list(io.StringIO(text, newline=""))
    reader = csv.reader(lines)
    return (
        record for record in reader if lines[reader.line_num - 1].strip(WHITE_SPACE)
    )


def nulls_last_key(*values: object) -> list[tuple]:
    return [(value is None, value) for value in values]
