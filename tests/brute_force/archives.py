"""Reference implementations of the jobs that read the ``zip_archives`` table."""

import hashlib
import io
import json
import re
import zipfile
import zlib
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.brute_force.values import (
    split_lines,
    parse_csv_records,
    to_date,
    to_decimal,
    to_integer,
    to_time,
)
from tests.support import read_table_rows


def is_data(name):
    return name.lower().endswith(".csv") and not name.startswith("__MACOSX")


def unpacked(data_dir, member_filter=is_data, max_members=None):
    """Yield each download's row, error code (or None) and (number, name, bytes) members."""
    for row in read_table_rows(data_dir, "zip_archives"):
        if row["http_status"] != 200:
            yield row, "http_error", []
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["body"] or b""))
            entries = enumerate(archive.infolist(), 1)
            selected = [
                (n, info) for n, info in entries if member_filter(info.filename)
            ]
            members = [
                (n, info.filename, archive.read(info))
                for n, info in selected[:max_members]
            ]
        except (zipfile.BadZipFile, zlib.error):
            yield row, "bad_archive", []
        else:
            yield row, None if members else "no_csv", members


def parse_member_records(content):
    """Return a CSV member's header and a getter per record mapping column names to text or None."""
    header, *records = list(parse_csv_records(content.decode(errors="ignore"))) or [[]]
    return header, [
        {n: v for n, v in zip(header, r) if v}.get for r in records if r != header
    ]


def archive_landing_job(data_dir):
    for row, error, members in unpacked(
        data_dir, lambda name: name.endswith(".csv"), 1
    ):
        extracted = [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for _, name, data in members
        ]
        metadata = extracted[0] if extracted else (None, None, None)
        yield row["url"], row["url"].split("/")[-1], error or "extracted", *metadata


def zip_top_level_extract(data_dir):
    for row, error, members in unpacked(
        data_dir, lambda n: n.endswith(".csv") and "/" not in n
    ):
        header_filename = (
            (row["content_disposition"] or "").partition("filename=")[2].strip('"')
        )
        name = (
            header_filename
            or [segment for segment in row["url"].split("/") if segment][-1]
        )
        size = sum(len(data) for *_, data in members)
        yield row["url"], name, error or "extracted", len(members), size


def zip_lines_with_provenance(data_dir):
    """Yield lines with their provenance, using a boolean flag in place of the error message."""
    for row, error, members in unpacked(data_dir):
        if error == "bad_archive":
            yield row["url"], 0, "ERROR", 0, None, True
        for member_no, name, data in members:
            for line_no, line in enumerate(
                split_lines(data.decode(errors="ignore")), 1
            ):
                yield row["url"], member_no, name, line_no, line, False


def zip_member_inventory(data_dir):
    for row, _, members in unpacked(data_dir, lambda name: True):
        first_csv_no = next(
            (member_no for member_no, name, _ in members if is_data(name)), None
        )
        for member_no, name, data in members:
            flags = (
                is_data(name),
                member_no == first_csv_no,
                is_data(name) and "/" not in name,
            )
            line_count = (
                len(split_lines(data.decode(errors="ignore")))
                if is_data(name)
                else None
            )
            yield row["url"], member_no, name, len(
                data
            ), *flags, name == "data.csv", line_count


def zip_header_layouts(data_dir):
    counts_by_layout = defaultdict(list)
    for row, _, members in unpacked(data_dir):
        for header, records in (parse_member_records(data) for *_, data in members):
            counts_by_layout[row["feed"], *header].append(len(records))
    for (feed, *header), record_counts in counts_by_layout.items():
        yield feed, header or [""], len(record_counts), sum(record_counts)


def stream_archive_ingest(data_dir):
    for row, error, members in unpacked(data_dir):
        record_count = sum(len(parse_member_records(data)[1]) for *_, data in members)
        yield row["url"], row["feed"], error or "ingested", len(members), record_count


def zip_trip_layouts_union(data_dir):
    string_columns = [
        "from_station_name",
        "start_station_name",
        "usertype",
        "member_casual",
        "gender",
    ]
    for row, _, members in unpacked(data_dir):
        for _, name, data in members if row["feed"] == "trips" else []:
            for record_no, get_field in enumerate(parse_member_records(data)[1], 1):
                yield (
                    row["url"],
                    name,
                    record_no,
                    get_field("trip_id") or get_field("ride_id"),
                    to_time(get_field("start_time") or get_field("started_at")),
                    to_time(get_field("end_time") or get_field("ended_at")),
                    to_decimal(get_field("tripduration", "").replace(",", "")),
                    *map(get_field, string_columns),
                )


def read_legacy_trips(data_dir):
    for _, _, members in unpacked(data_dir):
        for header, records in (parse_member_records(data) for *_, data in members):
            yield from records if "tripduration" in header else []


def trip_reports_job(data_dir):
    trips_by_day = defaultdict(list)
    for get_field in read_legacy_trips(data_dir):
        start = to_time(get_field("start_time"))
        trips_by_day[start and start.date()].append(get_field)
    for day, trips in trips_by_day.items():
        raw_durations = [
            get_field("tripduration", "").replace(",", "") for get_field in trips
        ]
        durations = [
            Decimal(text) for text in raw_durations if to_decimal(text) is not None
        ]
        mean = (
            (sum(durations) / len(durations)).quantize(Decimal("0.1"), ROUND_HALF_UP)
            if durations
            else None
        )
        yield day, sum(bool(get_field("trip_id")) for get_field in trips), (
            float(mean) if durations else None
        )


def drive_enrichment_job(data_dir):
    reports = [
        (row["url"], get_field, to_integer(get_field("capacity_bytes"), 64))
        for row, _, members in unpacked(data_dir)
        for *_, data in members
        for get_field in parse_member_records(data)[1]
        if row["feed"] == "drives"
    ]
    max_capacity = defaultdict(lambda: float("-inf"))
    for _, get_field, capacity in reports:
        if get_field("model") and capacity is not None:
            max_capacity[get_field("model")] = max(
                max_capacity[get_field("model")], capacity
            )
    distinct_capacities = set(max_capacity.values())
    for url, get_field, capacity in reports:
        day, serial, model = (
            to_date(get_field("date")),
            get_field("serial_number"),
            get_field("model"),
        )
        source = url.split("/")[-1].rsplit(".", 2)[0]
        file_date = to_date(next(iter(re.findall(r"\d{4}-\d\d-\d\d", source)), None))
        brand = model.split(" ")[0] if model and " " in model else "unknown"
        rank = model and 1 + sum(
            other > max_capacity[model] for other in distinct_capacities
        )
        natural_key = json.dumps(
            [day and str(day), serial], separators=",:", ensure_ascii=False
        )
        surrogate_key = hashlib.sha256(natural_key.encode()).hexdigest()
        yield url, day, serial, model, capacity, source, file_date, brand, rank, surrogate_key
