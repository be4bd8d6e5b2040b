"""Handcrafted tables covering edge cases. All data, including the corrupt inputs, is synthetic."""

import gzip
import json
import random
import zipfile
from datetime import date, datetime, timedelta

from tests.support import build_csv_line_rows, build_zip

INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2023-02-30 10:00:00",
    "2023-01-01 24:00:00",
    "2023-01-01 23:59:60",
    "2023-1-1 10:00:00",
    "2023-01-01T10:00:00",
    "2023-01-01 10:00:00 ",
    "2023-01-01 10:00:00\n",
    "2023-01-01 10:00:00.5",
    "2023-01-01",
    "0000-01-01 00:00:00",
]
INVALID_DATES = [
    None,
    "",
    "pending",
    "2022-02-30",
    "2022-6-1",
    " 2022-06-01",
    "2022-06-01 00:00:00",
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    None,
    "",
    "Elm",
    "elm",
    " Elm",
    "Elm ",
    'Oak, "Old"',
    "\ufb01",
    "\N{BICYCLE}",
]
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

RIDE_HEADER = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
    "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
)
TRIP_HEADER = (
    "trip_id,start_time,end_time,tripduration,from_station_name,gender,birthyear"
)
CLIMATE_HEADER = "STATION,DATE,NAME,HourlyDryBulbTemperature"
SAMPLE_HTTP_DATE = "Fri, 19 Jan 2024 15:45:07 GMT"
SITE = "https://a.example.org"


def tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "rides": rides(rng),
        "trips": trips(rng),
        "drive_stats": drive_stats(rng),
        "vehicles": vehicles(rng),
        **build_ledger_tables(rng),
        "csv_lines": csv_lines(),
        "delimited_lines": build_csv_line_rows(
            {"inbox/a": ["", "a;b", "1,5;'x;y'", "2"], "inbox/b": [" "]}
        ),
        "zip_archives": zip_archives(),
        "index_pages": index_pages(),
        "pages": pages(),
        "web_files": web_files(),
        "json_files": json_files(),
    }


def rides(rng: random.Random) -> list[dict]:
    """Generate rides around year boundaries, DST transitions and load cutoffs."""
    start_times = [
        "2022-12-25 23:59:59",
        "2023-03-12 01:30:00",
        "2023-06-30 12:00:00",
        "2023-11-05 00:30:00",
    ]
    station_ids = [None, "", "1", "01", "a", "A", "b", "c"]
    rows = []
    for _ in range(400):
        start = datetime.fromisoformat(rng.choice(start_times))
        start += timedelta(
            days=rng.choice([0, 0, 1, 7, 14, 28, 371]), hours=rng.randrange(2)
        )
        seconds = rng.choice([-90000, -1, 0, 1, 600, 7200, 86400, 86401, 2.4e9])
        end = start + timedelta(seconds=seconds)
        rows.append(
            {
                "ride_id": rng.choice(
                    [None, "", *(f"r{rng.randrange(150)}" for _ in range(12))]
                ),
                "rideable_type": rng.choice([None, "pedal_bike", "electric_bike"]),
                "started_at": rng.choice(
                    [rng.choice(INVALID_TIMESTAMPS), *[str(start)] * 6]
                ),
                "ended_at": rng.choice(
                    [rng.choice(INVALID_TIMESTAMPS), *[str(end)] * 6]
                ),
                "start_station_name": rng.choice(EDGE_CASE_NAMES),
                "start_station_id": rng.choice(station_ids),
                "end_station_id": rng.choice([*station_ids, "dead end"]),
                "start_lat": rng.choice(
                    [None, 39.99, 40.0, 42.0, 42.01, 45.0, float("nan")]
                ),
                "start_lng": -68.0,
                "end_lat": rng.choice([None, 42.0, 42.02, float("inf")]),
                "end_lng": -68.01,
                "received_at": start
                + timedelta(seconds=rng.choice([60, 86400, 86401, 9e6])),
            }
        )
    common_fields = {"received_at": datetime(2023, 7, 1)}
    isolated_pairs = [
        ("x", "y"),
        ("y", "x"),
        ("z", "y"),
        ("alone", None),
        (None, "also alone"),
        ("o", "o"),
    ]
    rows += [
        {"start_station_id": a, "end_station_id": b, **common_fields}
        for a, b in isolated_pairs
    ]
    valid_ride = {"ride_id": "sound", "received_at": datetime(2020, 1, 1)}
    return [*rows, *rows[:40], valid_ride]


def trips(rng: random.Random) -> list[dict]:
    """Generate trips with many ties, plus days whose mean duration is at a rounding midpoint."""
    durations = [
        None,
        "",
        "n/a",
        "1e3",
        " 5",
        "5.",
        ".5",
        "+5",
        "NaN",
        "-7.25",
        "1,200.0",
        "1200",
    ]
    birth_years = [None, -3, 999, 1000, 2030, 9999, 10000, *range(1980, 1992)]
    rows = []
    for _ in range(300):
        days = rng.choice([-365, -190, -1, 0, 3, 4, 14, 15, 17])
        start = datetime(2019, 12, 1) + timedelta(days=days)
        start += timedelta(seconds=rng.choice([0, 86399]))
        rows.append(
            {
                "trip_id": rng.choice([None, *range(8)]),
                "start_time": rng.choice(
                    [rng.choice(INVALID_TIMESTAMPS), *[str(start)] * 5]
                ),
                "tripduration": rng.choice([*durations, *map(str, range(60, 72))]),
                "from_station_id": rng.choice([None, 1, 2]),
                "from_station_name": rng.choice(EDGE_CASE_NAMES),
                "usertype": rng.choice([None, "", "Subscriber"]),
                "gender": rng.choice([None, "", "Male", "male ", "Female"]),
                "birthyear": rng.choice(birth_years),
            }
        )
    rounding_cases = {
        "2019-01-01": ["0.1", "0.6"],
        "2019-01-02": ["-0.1", "-0.2"],
        "2019-01-03": ["2.675"],
    }
    rows += [
        {"start_time": f"{day} 08:00:00", "tripduration": duration}
        for day, durations in rounding_cases.items()
        for duration in durations
    ]
    return [*rows, *rows[:30], {}, {}]


def drive_stats(rng: random.Random) -> list[dict]:
    """Generate drive reports with edge-case file names, models and capacities."""
    paths = [
        "",
        "x/",
        ".zip",
        "a..",
        "2021-05-05/latest.csv.zip",
        "d/s-2022-01-05.v2.csv.zip",
        "d.d/s-2022-01-05",
        "s-2022-02-30-resent-2022-03-01.zip",
        "s-12022-01-056.csv.zip",
        "s.2022-01-05.zip",
    ]
    models = [
        None,
        "",
        " lead",
        "ACME A1",
        "ACME  B2",
        "acme A1",
        "unknown X",
        "Solo",
        "Tab\tbed",
    ]
    rows = [
        {
            "source_path": rng.choice(paths),
            "report_date": rng.choice(
                [None, *(date(2022, 1, day) for day in range(1, 10))]
            ),
            "serial_number": rng.choice(
                [None, "", "null", "s1", "S1", "s1 ", 's"2', "s3"]
            ),
            "model": rng.choice(models),
            "capacity_bytes": rng.choice([None, -1, 500, 4000, rng.randrange(2**62)]),
            "failure": rng.choice([None, 0, 0, 0, 0, 1, 2]),
            "smart_5_raw": rng.choice([None, -4, 0, 2**63 - 1]),
        }
        for _ in range(150)
    ]
    null_capacity_rows = [
        {"source_path": "p", "model": model} for model in ("No Size", "None")
    ]
    return [*rows, *rows[:20], *null_capacity_rows]


def vehicles(rng: random.Random) -> list[dict]:
    """Generate vehicles with tied counts and nulls in every grouping column."""
    rows = [
        {
            "city": rng.choice(EDGE_CASE_NAMES),
            "postal_code": rng.choice([None, *range(12)]),
            "model_year": rng.choice([None, -1, 2020, 2021]),
            "make": rng.choice(EDGE_CASE_NAMES),
            "model": rng.choice([None, None, *EDGE_CASE_NAMES]),
            "dol_vehicle_id": vehicle_id,
        }
        for vehicle_id in range(70)
    ]
    return [*rows, *rows[:5]]


def build_ledger_tables(rng: random.Random) -> dict[str, list]:
    """Build ledger tables with every kind of invalid row and arrivals exactly at the cutoffs."""
    codes = [None, "", "c", "\N{BICYCLE}" * 10, "c", "x" * 11]
    arrival_times = [
        datetime(2022, 6, 1),
        datetime(2022, 7, 1),
        datetime(2022, 8, 1),
        datetime(2022, 9, 1),
    ]
    quantities = ["1", "2", "-3", "007", "2147483647", "-2147483648", None, ""] * 3
    quantities += ["2147483648", "+1", " 1", "1.0", "two", "-"]
    accounts = [
        {
            "customer_id": rng.choice([None, *range(60)]),
            "first_name": rng.choice([*EDGE_CASE_NAMES, "n" * 50, "n" * 51]),
            "address_2": rng.choice([None, "", "Flat 1"]),
            "state": rng.choice([None, "", "QA", "qa"]),
            "zip_code": rng.choice(codes),
            "join_date": rng.choice([*INVALID_DATES, *["2020-02-29"] * 20]),
            "received_at": rng.choice(arrival_times),
        }
        for _ in range(70)
    ]
    transactions = [
        {
            "transaction_id": rng.choice(
                [None, "", " ", "t" * 51, *map(str, range(300))]
            ),
            "transaction_date": rng.choice(
                [*INVALID_DATES, *["2022-06-01", "2022-06-02"] * 15]
            ),
            "product_id": rng.choice([None, *range(12)]),
            "product_code": rng.choice(codes),
            "quantity": rng.choice(quantities),
            "account_id": rng.choice([None, *range(60)]),
            "received_at": rng.choice(arrival_times),
        }
        for _ in range(300)
    ]
    return {
        "products": [
            (key, rng.choice(codes), "") for key in [None, None, 0, *range(10), 2**40]
        ],
        "accounts": [*accounts, *accounts[:3]],
        "account_transactions": [*transactions, *transactions[:10]],
    }


def shop(name: str, **extra_lines: list[str] | None) -> dict[str, list[str]]:
    """Build a valid shop export, then append extra lines per table. Pass None to omit a file."""
    valid_lines = {
        "products": ['1,c1,"Hose 3/4"", green"', "2,,"],
        "accounts": ["7,Ann,Lee,1 Elm Lane,,Elmton,QA,01234,2020-02-29"],
        "transactions": ["t1,2022-06-01,01,c1,Hose,-2,007", "t2,,,,,,"],
    }
    return {
        f"ledger/{name}/{table}.csv": ["header", *lines, *extra_lines.get(table, [])]
        for table, lines in valid_lines.items()
        if extra_lines.get(table, []) is not None
    }


def csv_lines() -> list[tuple]:
    """Build CSV lines for ride exports, vehicle registrations, shop exports and staff lists."""
    format_ride = "r,bike,{},{},Elm,007,Oak,A8,{},-68.1,,42,member".format
    noon = "2023-01-01 12:00:00"
    next_day = "2023-01-02 12:00:01"
    latitudes = ["42.5", "42.5", "", '""', '"-1"', "4W", " 42", "NaN"]
    vehicle_header = "Model,VIN (1-10),Make,Postal Code,Model Year,City,2020 Census Tract,DOL Vehicle ID"
    files = {
        "rides/a.csv": [
            RIDE_HEADER,
            *(format_ride(noon, next_day, latitude) for latitude in latitudes),
            format_ride("2023-01-08 00:00:00", noon, "1"),
            format_ride("2023-01-22 00:00:00", "soon", "1"),
            format_ride("2023-03-12 01:30:00", "2023-03-12 02:30:00", "1"),
            format_ride("2023-02-30 00:00:00", next_day, "1"),
            f'"r,1","",{noon},{noon}," Elm ""Old"" ",,,,,,,,',
            format_ride(noon, next_day, "1") + ",",
            "r,bike",
            RIDE_HEADER,
            "",
            " \t",
            ",,,,,,,,,,,,",
        ],
        "rides/header.only.csv": [RIDE_HEADER],
        "vehicles/a.csv": [
            vehicle_header,
            "Leaf,0AB,Acme,01234,2020,Elmton,0700,5000000000",
            "Leaf,0AB,Acme,01234,2020,Elmton,0700,5000000000",
            '"Leaf, GT",,acme,n/a,2147483648, Elmton,,-1',
            ",,,,,,,",
            ",,Acme,1234,2020.0,,,",
            vehicle_header,
            "short,line",
            "",
        ],
        "vehicles/b.csv": ["City,Colour,Make", "Oakton,red,Acme"],
        "staff/types.v1.csv": [
            f'small, wide ,day,time,mixed,{NO_BREAK_SPACE}none,"odd `name`",',
            "007,9223372036854775808,2020-02-29,2020-02-29 23:59:59,2020-01-01,,1.5,",
            "-1,1,,2023-03-12 02:30:00,2020-01-01 00:00:00,,2,x",
            "not,counted",
        ],
        "staff/prefix.csv": [
            "a,b",
            "a,b,c",
            "a,bc",
            "1",
            "1,2,3",
            NO_BREAK_SPACE,
            '"",""',
        ],
        "staff/one.csv": ["only", "1", "", "2"],
        "staff/notes.txt": ["1;2"],
        "ledger/stray.csv": ["a", "b"],
        "ledger/no-tables/readme.txt": ["hello"],
        **shop("sound"),
        **shop("also sound", products=["3,0123456789,x"]),
        **shop("no-accounts", accounts=None),
        **shop("blank-line", transactions=[""]),
        **shop("long-record", products=["3,c,d,e"]),
        **shop("same-key", products=["001,c,d"]),
        **shop("null-key", transactions=[",,,,,,"]),
        **shop("wide-id", products=["2147483648,c,d"]),
        **shop("long-code", products=["3,0123456789a,d"]),
        **shop("bad-date", accounts=["8,,,,,,,,2021-02-29"]),
        **shop("orphan", transactions=["t3,,3,,,,"]),
        "ledger/new/products.csv": ["header"],
        "ledger/new/accounts.csv": ["header"],
        "ledger/new/transactions.csv": ["header"],
    }
    headerless_rows = [
        ("rides/cut.csv", 2, format_ride(noon, noon, "1")),
        ("vehicles/cut.csv", 2, "a,b"),
    ]
    return build_csv_line_rows(files) + headerless_rows


def zip_archives() -> list[tuple]:
    """Build valid, empty, truncated and corrupt archives with edge-case members and records."""
    trips_csv = "\r\n".join(
        [
            "",
            TRIP_HEADER,
            '1,2019-12-01 10:00:00,2019-12-01 10:20:00,"1,200.0","Elm\r\n\r\n""Old""",Male,1990',
            " ",
            TRIP_HEADER,
            '2,2019-12-01 11:00:00,soon,60.5,Pier 3/4",,x,surplus',
            "T-3,2019-02-30 11:00:00",
            '""',
            ",2019-12-02 11:00:00,,n/a, Elm\N{LINE SEPARATOR}\f,Female,2001",
        ]
    ).encode()
    rides_csv = f"{RIDE_HEADER},note\rR1,bike,2020-01-01 00:00:00,,Oak,1,,,42.1,,,,casual,new\r\r"
    drives_csv = (
        b"capacity_bytes,model,serial_number,date,smart_1_raw\n4000,ACME A1,s\xff1,2022-01-05,9\n"
        b"4000,ACME A1,s1,2022-01-05,9\nbig,Solo,,2022-02-30\n-1, lead,s2,\n500,,s3\n"
    )
    stored_zip = build_zip(
        ("a.csv", trips_csv), ("b.csv", "a\nSOUND\n"), method=zipfile.ZIP_STORED
    )
    zip_with_note = build_zip(
        ("a.csv", trips_csv), ("note.txt", "SOUND"), method=zipfile.ZIP_STORED
    )
    bodies = {
        "both.zip?mirror=2": build_zip(
            ("old.csv", trips_csv + b"\xff\xfe"), ("sub/NEW.CSV", rides_csv)
        ),
        "mac.zip": build_zip(
            ("__MACOSX/._a.csv", b"\x00\x05"), ("d/", ""), ("data.csv", trips_csv)
        ),
        "slip.zip": build_zip(
            ("../../up.csv", "a\n1"), ("/abs.csv", "a\n"), ("..\\win.csv", "\n")
        ),
        "twins.zip": build_zip(
            ("same.csv", ""), ("same.csv", "a\n1\n\n"), method=zipfile.ZIP_BZIP2
        ),
        "text.zip": build_zip(("README.txt", "hello")),
        "get/1/": build_zip(),
        "second-bad.zip": stored_zip.replace(b"SOUND", b"WRONG"),
        "note-bad.zip": zip_with_note.replace(b"SOUND", b"WRONG"),
        "cut.zip": stored_zip[:-30],
        "page.zip": b"<html>Try again later</html>",
        "nothing.zip": b"",
        "null.zip": None,
    }
    headers = [
        'attachment; filename="a b.zip"',
        "filename=a.zip; size=1",
        'filename=""',
        "FILENAME=x",
    ]
    return [
        *(
            (f"{SITE}/{name}", "trips", 200, None, body)
            for name, body in bodies.items()
        ),
        *(
            (f"{SITE}/named/{n}", "trips", 200, header, stored_zip)
            for n, header in enumerate(headers)
        ),
        (f"{SITE}/gone.zip", "trips", 404, None, stored_zip),
        (f"{SITE}/silent.zip", "drives", None, None, None),
        (
            f"{SITE}/s-2022-01-05.v2.csv.zip",
            "drives",
            200,
            None,
            build_zip(("d.csv", drives_csv)),
        ),
        (
            f"{SITE}/2022-01-05/latest.zip",
            "drives",
            200,
            None,
            build_zip(("d.csv", drives_csv)),
        ),
        (
            f"{SITE}/weather.zip",
            "weather",
            200,
            None,
            build_zip(("w.csv", "wind,rain\n3,0\n")),
        ),
    ]


def index_pages() -> list[tuple]:
    """Build directory listings with every link format, link-like markup and link cycles."""
    root_html = f"""<!DOCTYPE html><html><head><script>var a = '<a href="script.csv"><table>';</script>
        <style>a > b {{}}</style></head><body><!-- <a href="comment.csv">x</a> <tr> -->
        <img alt='<a href="alt.csv">'> 1 < 2 <abbr href="abbr.csv">no</abbr>
        <TABLE class="files wide">
        <tr><th><a href="?sort=name">Name</a></th><TH> Last <b>seen </b></TH></tr>
        <tr></tr>
        <tr><td><a href="../">Parent Directory</a></td><td>&nbsp; </td></tr>
        <tr><td><a name="top">top</a><A title="a > b" HREF='gone.csv'>gone</A></td>
            <td>soon</td></tr>
        <tr><td><a href=UP.CSV>up</a></td><td>2024-01-19 10:27</td>
            <td>&deg;F &amp;lt; "x", y</td></tr>
        <tr><td><a data-href="no.csv"
            href = "./a&amp;b&#46;csv">a</a></td><td><b>2024-01-19</b> 10:27&nbsp;</td></tr>
        <tr><td><a href="d/../hot.csv">hot</a></td><td>2024-01-19 10:27</td></tr>
        <tr><td><a href="d/#top">d</a></td></tr>
        <tr><th>side</th><td><a href="">self</a></td><td>2024-02-30 10:27</td></tr>
        <tr><td>no link</td><td><a href="x.csv?v=1">x</a></td></tr>
        </TABLE><table class=legend><tr><th>Key</th></tr>
        <tr><td><a href="{SITE}/hot.csv">again</a></td><td></td></tr></table></body></html>"""
    preformatted_html = """<pre><a href="../">Parent Directory</a> <a href=..> Parent Directory</a>
        <a href="e/"><img src=e.gif></a> <a name=n>No <b>link</b> &amp; more</a> <a href>empty</a>
        <a href="/failed.csv">&nbsp;</a> <a href="../../../iso.csv">iso</a>
        <a href=/late.csv>late</a>
        <a href="//a.example.org/bodiless.csv">b</a> <a href="/hot.csv">hot</a></pre>"""
    return [
        (f"{SITE}/", root_html),
        (f"{SITE}/d/", preformatted_html),
        (
            f"{SITE}/d/e/",
            '<a href="../">up</a><a href="https://c.example.org/far/">far</a>',
        ),
        (f"{SITE}/unlisted/", '<a href="/hot.csv">hot</a><a href="/">home</a>'),
        (f"{SITE}/empty/", ""),
        (f"{SITE}/no-rows/", "<table></table><a href='/no-column.csv'>x</a>"),
        ("https://0.example.org/", f'<a href="{SITE}/d/">d</a>'),
        ("https://c.example.org/far/", f'<a href="{SITE}/d/e/.">back</a>'),
        ("https://c.example.org", '<a href="far/">not a root</a>'),
    ]


def pages() -> list[tuple]:
    """Build web pages, including rows with a null URL or null content."""
    return [
        (1, None, "<a href=a>one</a><!-- <table> --><a href=a>one</a>"),
        (2, f"{SITE}/2", None),
        (3, f"{SITE}/3", "<table><a href=a>hidden by the table</a></table>"),
    ]


def web_files() -> list[tuple]:
    """Build climate CSVs, manifests and the gzipped text files the manifests reference."""
    hot_csv = "\r\n".join(
        [
            "",
            CLIMATE_HEADER,
            '1,2023-01-01T11:00:00,"ELM,\nQA",90.0',
            '1,2023-01-01T10:00:00,"ELM",90',
            "1,,ELM,90",
            "  ",
            "1,2023-01-01T12:00:00,ELM,91s",
            "1,2023-02-30T12:00:00,ELM,9",
            CLIMATE_HEADER,
            "1,2023-03-12",
            "",
        ]
    ).encode()
    cold_csv = b'"HourlyDryBulbTemperature","DATE"\n"-3.5",""\n"-12","2023-03-12T01:00:00"\n*,x'
    text = f"\tone {NO_BREAK_SPACE}\r\n\rtwo\N{LINE SEPARATOR}\N{BICYCLE}\x1f\n \none".encode()
    gzip_bodies = {
        "two-members": gzip.compress(text[:-9]) + gzip.compress(text[-9:]),
        "empty": gzip.compress(b""),
        "one-blank": gzip.compress(b"\n"),
        "cut": gzip.compress(text)[:-3],
        "not-utf8": gzip.compress(b"sound\n\xff"),
        "plain": text,
        "no-bytes": b"",
        "no-body": None,
    }
    entries = [f"t/{name}.txt.gz" for name in (*gzip_bodies, "failed", "absent")]

    def build_manifest(name: str, lines: list[str]) -> tuple:
        return (
            f"{SITE}/m/{name}.paths.gz",
            200,
            None,
            gzip.compress("\n".join(lines).encode()),
        )

    return [
        (f"{SITE}/hot.csv", 200, "Fri, 19 Jan 2024 15:45:00 GMT", hot_csv),
        (f"{SITE}/a&b.csv", 200, "Fri, 19 Jan 2024 15:45:59 GMT", cold_csv),
        (
            f"{SITE}/late.csv",
            200,
            "Fri, 19 Jan 2024 15:46:00 GMT",
            CLIMATE_HEADER.encode(),
        ),
        (f"{SITE}/iso.csv", 200, "2024-01-19T15:45:00Z", b""),
        (
            f"{SITE}/no-column.csv",
            200,
            SAMPLE_HTTP_DATE,
            b"DATE,NAME\n2023-01-01T00:00:00,ELM\n",
        ),
        (f"{SITE}/bodiless.csv", 200, SAMPLE_HTTP_DATE, None),
        (f"{SITE}/failed.csv", 503, SAMPLE_HTTP_DATE, hot_csv),
        (f"{SITE}/UP.CSV", 200, SAMPLE_HTTP_DATE, hot_csv),
        *(
            (f"{SITE}/t/{name}.txt.gz", 200, None, body)
            for name, body in gzip_bodies.items()
        ),
        (f"{SITE}/t/failed.txt.gz", None, None, gzip.compress(text)),
        build_manifest(
            "all", ["", NO_BREAK_SPACE, f"\t{entries[0]}\r", *entries, "m/all.paths.gz"]
        ),
        *(
            build_manifest(str(index), [entry, entries[0]])
            for index, entry in enumerate(entries)
        ),
        build_manifest("blank", [" "]),
        (f"{SITE}/m/cut.paths.gz", 200, None, gzip.compress(entries[0].encode())[:-1]),
    ]


def json_files() -> list[tuple]:
    """Build JSON files with key collisions, deep nesting, every value type and invalid input."""
    bodies = {
        "a/site.json": json.dumps(
            {
                "id": 1,
                "ID": "1",
                "big": 10**25,
                "note": ' two\nlines, "quoted" \N{BICYCLE}',
                "": {"": True},
                "none": None,
                "empty": {"inner": {}},
                "list": [1.5, {"a": [None, False, "x"]}, []],
            }
        ),
        "b/site.json": '{"a.b": 1, "a": {"b": "later", "c": 2}, "a.c": [], "k": 1, "k": -2e-3}',
        "b/site.v2.json": '[{"id": 1}, {}, {"id": "x", "site note": ""}, {"id": 1}]',
        "b/deep.json": '{"n":' * 150 + "0" + "}" * 150,
        "../.json": '{"id": false}',
        "no-cells.json": "{}",
        "no-records.json": " [] ",
        "mixed.json": '[{"id": 1}, 2]',
        "scalar.json": "17",
        "null.json": "null",
        "cut.json": '{"id": 1',
        "nan.json": '{"id": NaN}',
        "trailing.json": '{"id": 1} x',
        "blank.json": "",
        "upper.JSON": '{"id": 1}',
    }
    return list(bodies.items())
