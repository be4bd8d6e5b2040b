"""Reference implementations of the jobs that read the ``csv_lines`` table."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

from tests.brute_force.values import (
    WHITE_SPACE,
    parse_csv_line,
    nulls_last_key,
    to_date,
    to_decimal,
    to_integer,
    to_time,
)
from tests.support import read_table_rows

# Vehicle CSV headers in table order, mapped to the integer bit width (None for string columns).
VEHICLE_SCHEMA = {
    "VIN (1-10)": None,
    "County": None,
    "City": None,
    "State": None,
    "Postal Code": 32,
    "Model Year": 32,
    "Make": None,
    "Model": None,
    "Electric Vehicle Type": None,
    "Clean Alternative Fuel Vehicle (CAFV) Eligibility": None,
    "Electric Range": 64,
    "Base MSRP": 64,
    "Legislative District": 64,
    "DOL Vehicle ID": 64,
    "Vehicle Location": None,
    "Electric Utility": None,
    "2020 Census Tract": None,
}
# Validation rule for each ledger column: a converter function or a maximum length.
LEDGER_SCHEMAS = {
    "products": [to_integer, 10, str],
    "accounts": [to_integer, 50, 50, str, str, 50, 50, 10, to_date],
    "transactions": [50, to_date, to_integer, 10, str, to_integer, to_integer],
}


def files(data_dir, folder="", suffix=""):
    """Return each matching file's path, header (or None) and other lines keyed by line number."""
    lines_by_path = defaultdict(dict)
    for row in read_table_rows(data_dir, "csv_lines"):
        if row["file_path"].startswith(folder) and row["file_path"].endswith(suffix):
            lines_by_path[row["file_path"]][row["line_no"]] = row["line_text"]
    return [(path, lines.pop(1, None), lines) for path, lines in lines_by_path.items()]


def parse_valid_records(header, lines):
    columns = parse_csv_line(header)
    records = ((line_no, parse_csv_line(line)) for line_no, line in lines.items())
    return {
        n: fields
        for n, fields in records
        if len(fields) == len(columns) and fields != columns
    }


def ride_csv_typed_scan(data_dir):
    for path, _, lines in files(data_dir, "rides/"):
        for line_no, line in lines.items():
            row = [field or None for field in parse_csv_line(line)]
            if len(row) == 13 and all(
                v is None or to_decimal(v) is not None for v in row[8:12]
            ):
                row[2:4], row[8:12] = map(to_time, row[2:4]), map(to_decimal, row[8:12])
                yield path, line_no, *row


def ride_csv_dropped_lines(data_dir):
    columns = ["start_lat", "start_lng", "end_lat", "end_lng"]
    for path, _, lines in files(data_dir, "rides/"):
        for line_no, line in lines.items():
            row = parse_csv_line(line)
            invalid_columns = [
                name
                for name, text in zip(columns, row[8:])
                if text and to_decimal(text) is None
            ]
            if len(row) != 13:
                yield path, line_no, "wrong_field_count", line
            elif invalid_columns:
                yield path, line_no, f"bad_{invalid_columns[0]}", line


def ride_counts_job(data_dir):
    daily_counts = Counter(
        row[4] and row[4].date() for row in ride_csv_typed_scan(data_dir)
    )
    weekly_counts = Counter(
        day.isocalendar().week for day in daily_counts.elements() if day
    ).values()
    weekly_stats = (
        (fmean(weekly_counts), max(weekly_counts), min(weekly_counts))
        if weekly_counts
        else (None, None, None)
    )
    for day, count in daily_counts.items():
        prev_week_count = day and daily_counts.get(day - timedelta(7))
        change = prev_week_count and count - prev_week_count
        yield day, day and day.isoweekday(), count, prev_week_count, change, *weekly_stats


def ride_quality_gate_job(data_dir):
    durations_by_day = defaultdict(list)
    for start, end in (row[4:6] for row in ride_csv_typed_scan(data_dir)):
        seconds = [(end - start) // timedelta(seconds=1)] if start and end else []
        durations_by_day[start and str(start.date())] += seconds
    passed = all(sum(seconds) <= 86400 for seconds in durations_by_day.values())
    for day, seconds in durations_by_day.items():
        yield day, sum(seconds) if seconds else None, int(sum(seconds) <= 86400), passed


def csv_ragged_row_repair(data_dir):
    for path, header, lines in files(data_dir, suffix=".csv"):
        for line_no, line in lines.items():
            if (
                header is not None
                and line.strip(WHITE_SPACE)
                and not line.startswith(header)
            ):
                columns = [name.strip(WHITE_SPACE) for name in parse_csv_line(header)]
                n_fields = len(parse_csv_line(line))
                n_columns = len(columns)
                repair = (
                    "padded"
                    if n_fields < n_columns
                    else "cut" if n_fields > n_columns else "none"
                )
                yield path, line_no, n_fields, repair, columns, (
                    parse_csv_line(line) + [""] * n_columns
                )[:n_columns]


def csv_schema_inference(data_dir):
    converters = {
        "bigint": lambda text: to_integer(text, 64),
        "double": to_decimal,
        "date": to_date,
        "timestamp": to_time,
    }
    for path, header, lines in files(data_dir, suffix=".csv"):
        if header is None:
            continue
        records = parse_valid_records(header, lines).values()
        for index, raw_name in enumerate(parse_csv_line(header)):
            values = [fields[index] for fields in records if fields[index]]
            matching_types = (
                data_type
                for data_type, convert in converters.items()
                if values and None not in map(convert, values)
            )
            name = raw_name.strip(WHITE_SPACE)
            inferred_type = next(matching_types, "string")
            final_type = "string" if name == "end_station_id" else inferred_type
            table = path.split("/")[-1].split(".")[0]
            yield path, index + 1, table, name, len(values), inferred_type, final_type


def csv_inferred_scan(data_dir):
    converters = {
        "bigint": lambda text: to_integer(text, 64),
        "double": to_decimal,
        "date": to_date,
        "timestamp": to_time,
        "string": lambda text: text or None,
    }
    overrides = dict.fromkeys(["ride_id", "rideable_type", "member_casual"], "string")
    overrides |= dict.fromkeys(["started_at", "ended_at"], "timestamp")
    for prefix in ("start", "end"):
        overrides |= {f"{prefix}_lat": "double", f"{prefix}_lng": "double"}
        overrides |= {
            f"{prefix}_station_name": "string",
            f"{prefix}_station_id": "string",
        }
    csv_files = files(data_dir, suffix=".csv")
    records = {
        path: parse_valid_records(header, lines)
        for path, header, lines in csv_files
        if header is not None
    }
    for path, position, _, name, _, inferred_type, _ in csv_schema_inference(data_dir):
        data_type = overrides.get(name, inferred_type)
        for line_no, fields in records[path].items():
            text = fields[position - 1]
            value = converters[data_type](text)
            values = (
                value if output_type == data_type else None
                for output_type in converters
            )
            invalid_text = text if text and value is None else None
            yield path, line_no, position, name, data_type, *values, invalid_text


def vehicle_csv_to_table(data_dir):
    for path, header, lines in files(data_dir, "vehicles/"):
        for line_no, fields in (
            parse_valid_records(header, lines).items() if header is not None else []
        ):
            get_field = dict(zip(parse_csv_line(header), fields)).get
            values = (
                to_integer(get_field(name), bits) if bits else get_field(name) or None
                for name, bits in VEHICLE_SCHEMA.items()
            )
            yield path, line_no, *values


def vehicle_reports_job(data_dir):
    rows = [
        dict(zip(VEHICLE_SCHEMA, row[2:])) for row in vehicle_csv_to_table(data_dir)
    ]

    def count_by(*columns):
        return Counter(tuple(row[name] for name in columns) for row in rows)

    def sort_by_count_desc(counts):
        return sorted(
            counts.items(), key=lambda item: (-item[1], nulls_last_key(*item[0]))
        )

    for (city,), count in count_by("City").items():
        yield "per_city", city, None, None, None, None, count
    for (year,), count in count_by("Model Year").items():
        yield "per_model_year", None, None, year, None, None, count
    model_counts = {
        make_model: count if make_model[1] else 0
        for make_model, count in count_by("Make", "Model").items()
    }
    for make_model, count in sort_by_count_desc(model_counts)[:3]:
        yield "top_models", None, None, None, *make_model, count
    top_by_postal_code = {}
    for (code, *make_model), count in sort_by_count_desc(
        count_by("Postal Code", "Make", "Model")
    ):
        top_by_postal_code.setdefault(
            code, ("top_per_postal_code", None, code, None, *make_model, count)
        )
    yield from top_by_postal_code.values()


def ledger_load_job(data_dir):
    exports_by_shop = defaultdict(dict)
    for path, _, lines in files(data_dir, "ledger/"):
        if path.count("/") > 1:
            _, shop, file = path.split("/", 2)
            exports_by_shop[shop][file] = [
                parse_csv_line(line) for line in lines.values()
            ]
    for shop, export in exports_by_shop.items():
        committed = is_valid_export(export)
        for table in LEDGER_SCHEMAS:
            rows_read = len(export.get(f"{table}.csv", []))
            yield shop, table, committed, rows_read, rows_read if committed else 0


def is_valid_export(export):
    def is_valid_field(text, rule):
        return not text or (
            len(text) <= rule if isinstance(rule, int) else rule(text) is not None
        )

    primary_keys = {}
    for table, rules in LEDGER_SCHEMAS.items():
        records = export.get(f"{table}.csv")
        if records is None:
            return False
        if not all(
            len(r) == len(rules) and r[0] and all(map(is_valid_field, r, rules))
            for r in records
        ):
            return False
        primary_keys[table] = {
            r[0] if table == "transactions" else int(r[0]) for r in records
        }
        if len(primary_keys[table]) < len(records):
            return False
    return all(
        not record[index] or int(record[index]) in primary_keys[parent_table]
        for record in export["transactions.csv"]
        for index, parent_table in ((2, "products"), (6, "accounts"))
    )
