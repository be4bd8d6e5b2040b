"""Randomly generated input files for fuzz testing, to cover unanticipated edge cases."""

import csv
import gzip
import io
import json
import random

from tests.awkward_data import (
    CLIMATE_HEADER,
    SAMPLE_HTTP_DATE,
    RIDE_HEADER,
    SITE,
    TRIP_HEADER,
)
from tests.support import build_csv_line_rows, build_zip

LINE_ENDS = ["\n", "\r\n", "\r"]
CHARACTERS = 'ab1 ,".-\\\t\f\x85\xa0\N{LINE SEPARATOR}\N{BICYCLE}'
VALUES = [
    "",
    "7",
    "-5",
    "88.25",
    "1,200.0",
    "9" * 18,
    "9" * 19,
    "\N{ARABIC-INDIC DIGIT ONE}",
]
TIMES = [
    "2023-01-02",
    "2023-01-00 10:00:00",
    "2023-01-02 10:00:00",
    "2023-01-09 11:00:00",
]
FOLDER_HEADERS = {
    "staff": "a,b,c, d",
    "vehicles": "Model,VIN (1-10),Make,Postal Code,Model Year,City",
}
FEED_HEADERS = [
    ("trips", TRIP_HEADER),
    ("trips", RIDE_HEADER),
    ("drives", "date,serial_number,model,capacity_bytes"),
]
PAGE_TEXT = [
    "a",
    " ",
    "\n",
    " < ",
    ">",
    "&nbsp;",
    "&lt;b&gt;",
    "&amp",
    "&#150;",
    "&bogus;",
]
PAGE_MARKUP = [
    "<b>x </b>",
    "<br/>",
    "<!-- <td> -->",
    '<script>"</td><a href=1.csv>"</script>',
    '<img alt="<td>">',
]


class RandomDataGenerator(random.Random):
    """Generates random text, CSV files, HTML pages and JSON values."""

    def several(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def text(self, fragments=CHARACTERS, max_fragments=4):
        return "".join(self.choices(fragments, k=self.randint(0, max_fragments)))

    def some_columns(self, header):
        columns = header.split(",")
        return self.sample(columns, self.randint(1, len(columns)))

    def record(self, fields):
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def csv_lines(self, columns, characters=CHARACTERS):
        def generate_line():
            num_fields = max(len(columns) + self.choice([-1, 0, 0, 0, 0, 1]), 1)
            texts = [self.text(characters) for _ in columns]
            fields = self.choices(VALUES + TIMES + texts, k=num_fields)
            non_data_lines = [",".join(columns), self.record(columns), "", "\t\xa0"]
            return self.choice(non_data_lines + [self.record(fields)] * 12)

        return [",".join(columns), *self.several(generate_line, 10)]

    def csv_body(self, header):
        lines = self.csv_lines(self.some_columns(header), [*CHARACTERS, *LINE_ENDS])
        line_ending = self.choice(LINE_ENDS)
        return (line_ending.join(lines) + self.choice(["", line_ending])).encode()

    def element(self, tag, content, attribute=""):
        start_tag, end_tag = self.choices([tag, tag.upper()], k=2)
        extra_attr = self.choice(["", " id=x", '\ntitle="a>b"'])
        return f"<{start_tag}{extra_attr}{attribute}>{content}</{end_tag}{self.choice(['', ' '])}>"

    def anchor(self):
        prefix = self.choice(["", "", "/", f"{SITE}/"]) + self.text(
            ["../", "./", "d/"], 3
        )
        target = self.choice(
            ["1/", "2/", "#top", "a&amp;b&#46;csv", f"{self.randrange(50)}.csv"]
        )
        quote = self.choice(['"', "'", ""])
        href = (
            self.choice([" href=", " HREF = ", " name="])
            + quote
            + prefix
            + target
            + quote
        )
        label = self.choice([self.text(PAGE_TEXT + PAGE_MARKUP), "Parent Directory"])
        return self.element("a", label, href)

    def content(self):
        return self.choice(
            [self.anchor(), self.text(PAGE_TEXT + PAGE_MARKUP), "2024-01-19 10:27 "]
        )

    def table(self):
        def generate_cell():
            return self.element(self.choice(["td", "td", "td", "th"]), self.content())

        def generate_row():
            return self.element("tr", "".join(self.several(generate_cell, 3)))

        return self.element("table", "".join(self.several(generate_row, 4)))

    def page(self):
        return "".join(
            self.several(lambda: self.choice([self.table, *[self.content] * 4])(), 8)
        )

    def json_object(self, depth=3):
        return dict(
            self.several(lambda: (self.text("ab.", 3), self.json_value(depth - 1)), 4)
        )

    def json_value(self, depth=3):
        values = [None, True, self.random(), self.randrange(10**20), self.text()]
        if depth > 0:
            objects = self.several(lambda: self.json_object(depth), 2)
            values += [self.json_object(depth), objects] * 3
        return self.choice(values)


def tables(seed: int) -> dict[str, list]:
    """Generate random rows for the raw file tables, keyed by table name."""
    rng = RandomDataGenerator(seed)
    files = {}
    archives = []
    downloads = []
    listings = []
    documents = []
    for i in range(40):
        files[f"rides/{i}.csv"] = rng.csv_lines(RIDE_HEADER.split(","))
        for folder, header in FOLDER_HEADERS.items():
            files[f"{folder}/{i}.csv"] = rng.csv_lines(rng.some_columns(header))

        feed, header = rng.choice(FEED_HEADERS)
        member_names = rng.sample(
            ["a.csv", "B.CSV", "d/c.csv", "x.txt"], rng.randint(0, 4)
        )
        body = build_zip(*((name, rng.csv_body(header)) for name in member_names))
        archives.append((f"{SITE}/s-2022-01-{i:02}.csv.zip", feed, 200, None, body))

        paths = [" ", f"{rng.randrange(45)}.txt.gz\n", *LINE_ENDS]
        bodies = {
            "csv": rng.csv_body(CLIMATE_HEADER),
            "txt.gz": gzip.compress(rng.text([*CHARACTERS, *LINE_ENDS], 30).encode()),
            "paths.gz": gzip.compress(rng.text(paths, 8).encode()),
        }
        downloads += [
            (f"{SITE}/{i}.{ext}", 200, SAMPLE_HTTP_DATE, bodies[ext]) for ext in bodies
        ]
        listings += [
            (f"{SITE}/{parent}{i}/", rng.page()) for parent in ("", "d/", "1/")
        ]
        documents += [
            (f"{subdir}/{i}.json", json.dumps(rng.json_value())) for subdir in range(4)
        ]
    return {
        "csv_lines": build_csv_line_rows(files),
        "zip_archives": archives,
        "web_files": downloads,
        "index_pages": [(f"{SITE}/", "<a href=1/></a><a href=d/2/></a>"), *listings],
        "pages": [(page_id, None, rng.page()) for page_id in range(20)],
        "json_files": documents,
    }
