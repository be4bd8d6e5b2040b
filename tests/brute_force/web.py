"""Brute-force reference implementations of the directory listing, climate and manifest jobs."""

import gzip
import zlib
from collections import Counter, defaultdict
from datetime import datetime
from html.parser import HTMLParser
from statistics import fmean
from urllib.parse import urldefrag, urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement

from tests.brute_force.values import (
    WHITE_SPACE,
    split_lines,
    parse_csv_records,
    to_date,
    to_decimal,
    to_time,
)
from tests.support import read_table_rows

HTTP_DATE = "%a, %d %b %Y %H:%M:%S GMT"


class Page(HTMLParser):
    """An HTML page parsed into an element tree, with a separate element for each text node."""

    def __init__(self, html):
        super().__init__()
        self.root = Element("page")
        self.path = [self.root]
        self.piece = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.piece = None
        self.path.append(
            SubElement(self.path[-1], tag, {k: v or "" for k, v in reversed(attrs)})
        )

    def handle_comment(self, data):
        self.piece = None

    def handle_endtag(self, tag):
        self.piece = None
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag in ("script", "style"):
            return
        # The parser emits an unescaped "<" separately, so merge adjacent chunks into one text node.
        if self.piece is None:
            self.piece = SubElement(self.path[-1], "#text")
        self.piece.text = (self.piece.text or "") + data


def resolve_url(base, href):
    """Resolve a URL like ``urljoin``, also removing dot segments from absolute links (RFC 3986)."""
    joined = urlsplit(urljoin(base, href))
    return joined._replace(
        path=urlsplit(urljoin("http://host", joined.path)).path
    ).geturl()


def parse_index_pages(data_dir):
    return {
        row["url"]: Page(row["html"]).root
        for row in read_table_rows(data_dir, "index_pages")
    }


def hrefs(element):
    return [
        anchor.get("href") for anchor in element.iter("a") if "href" in anchor.attrib
    ]


def web_files(data_dir):
    return {row["url"]: row for row in read_table_rows(data_dir, "web_files")}


def index_csv_links(data_dir):
    for url, page in parse_index_pages(data_dir).items():
        for link_no, href in enumerate(
            (h for h in hrefs(page) if h.endswith(".csv")), 1
        ):
            yield url, link_no, href, resolve_url(url, href), resolve_url(
                url, href
            ).split("/")[-1]


def index_minute_matches(data_dir):
    files = web_files(data_dir)
    for page_url, link_no, _, url, _ in index_csv_links(data_dir):
        if url in files and files[url]["http_status"] == 200:
            modified = to_time(files[url]["last_modified"], HTTP_DATE)
            if modified and modified.replace(second=0) == datetime(2024, 1, 19, 15, 45):
                yield page_url, link_no, url, modified


def index_match_max_temperature_job(data_dir):
    first_matches = {
        page: url
        for page, _, url, _ in sorted(index_minute_matches(data_dir), reverse=True)
    }
    max_temps = {row[0]: row[3] for row in hottest_readings_per_file(data_dir)}
    for page_url in parse_index_pages(data_dir):
        url = first_matches.get(page_url)
        yield page_url, url, url and url.split("/")[-1], max_temps.get(url)


def index_broken_links(data_dir):
    files = web_files(data_dir)
    for page_url, link_no, _, url, _ in index_csv_links(data_dir):
        if url not in files:
            yield page_url, link_no, url, "missing"
        elif files[url]["http_status"] != 200:
            yield page_url, link_no, url, "http_error"
        elif not to_time(files[url]["last_modified"], HTTP_DATE):
            yield page_url, link_no, url, "no_date"


def index_listing_rows(data_dir):
    for url, page in parse_index_pages(data_dir).items():
        match_found = False
        for row_no, row in enumerate(page.iter("tr"), 1):
            cells = list(row.iter("td"))
            if row_no > 1 and len(cells) > 1 and hrefs(cells[0]):
                href = hrefs(cells[0])[0]
                modified_text = "".join(cells[1].itertext()).strip(WHITE_SPACE)
                selected = (
                    not match_found
                    and href.endswith(".csv")
                    and modified_text == "2024-01-19 10:27"
                )
                match_found |= selected
                yield url, row_no, href, modified_text, to_time(
                    modified_text, "%Y-%m-%d %H:%M"
                ), selected


def html_table_rows(data_dir):
    def extract_text(cell):
        return "".join(fragment.strip(WHITE_SPACE) for fragment in cell.itertext())

    for url, page in parse_index_pages(data_dir).items():
        for table in list(page.iter("table"))[:1]:
            headers = dict(enumerate(map(extract_text, table.iter("th")), 1))
            for row_no, row in list(enumerate(table.iter("tr"), 1))[1:]:
                cells = (
                    element for element in row.iter() if element.tag in ("td", "th")
                )
                for cell_no, cell in enumerate(cells, 1):
                    yield url, row_no, cell_no, headers.get(cell_no), extract_text(cell)


def page_link_list(data_dir):
    for source in ("index_pages", "pages"):
        for row in read_table_rows(data_dir, source):
            page = Page(row["html"] or "").root
            for link_no, anchor in enumerate(
                [] if list(page.iter("table")) else page.iter("a"), 1
            ):
                text = "".join(anchor.itertext())
                if (label := text.strip(WHITE_SPACE)) and text != "Parent Directory":
                    href = anchor.get("href", "")
                    yield source, row.get("page_id"), row["url"], link_no, label, href


def index_tree_depths(data_dir):
    pages = parse_index_pages(data_dir)
    queue = [(0, url, url) for url in pages if url == urljoin(url, "/")]
    visited = {}
    while queue:
        queue.sort()
        depth, root, url = queue.pop(0)
        if url in pages and url not in visited:
            visited[url] = depth, root
            queue += [
                (depth + 1, root, urldefrag(resolve_url(url, h)).url)
                for h in hrefs(pages[url])
            ]
    return [(url, *visited.get(url, (None, None))) for url in pages]


def read_climate_files(data_dir):
    """Yield each climate file's URL, record count and (timestamp string, temperature) readings."""
    for url, row in web_files(data_dir).items():
        if (
            row["http_status"] == 200
            and row["body"] is not None
            and url.endswith(".csv")
        ):
            header, *records = list(parse_csv_records(row["body"].decode())) or [[]]
            record_dicts = [dict(zip(header, record)) for record in records]
            readings = [
                (
                    record.get("DATE", ""),
                    to_decimal(record.get("HourlyDryBulbTemperature")),
                )
                for record in record_dicts
            ]
            yield url, len(records), [
                reading for reading in readings if reading[1] is not None
            ]


def hottest_readings_per_file(data_dir):
    for url, record_count, readings in read_climate_files(data_dir):
        max_temp = max((temp for _, temp in readings), default=None)
        timestamps = (
            timestamp for timestamp, temp in readings if timestamp and temp == max_temp
        )
        earliest_timestamp = min(timestamps, default=None)
        yield url, record_count, len(readings), max_temp, earliest_timestamp


def climate_readings_load_job(data_dir):
    files = web_files(data_dir)
    measure_cols = [
        "HourlyDryBulbTemperature",
        "HourlyRelativeHumidity",
        "HourlyWindSpeed",
    ]
    for url in {link[3] for link in index_csv_links(data_dir)} & files.keys():
        if files[url]["http_status"] == 200 and files[url]["body"] is not None:
            header, *records = list(parse_csv_records(files[url]["body"].decode())) or [
                []
            ]
            for record_no, record in enumerate(records, 1):
                get_field = dict(reversed(list(zip(header, record)))).get
                timestamp = to_time(get_field("DATE"), "%Y-%m-%dT%H:%M:%S")
                station_fields = (
                    get_field("STATION") or None,
                    get_field("NAME") or None,
                )
                yield url, record_no, *station_fields, timestamp, *(
                    to_decimal(get_field(name)) for name in measure_cols
                )


def rides_and_temperature_per_day(data_dir):
    temps_by_day = defaultdict(list)
    for *_, readings in read_climate_files(data_dir):
        for timestamp, temp in readings:
            temps_by_day[to_date(timestamp[:10])].append(temp)
    start_times = (
        to_time(ride["started_at"]) for ride in read_table_rows(data_dir, "rides")
    )
    for day, ride_count in Counter(
        start.date() for start in start_times if start
    ).items():
        temps = temps_by_day[day]
        yield day, ride_count, len(temps), fmean(temps) if temps else None, max(
            temps, default=None
        )


def read_gzip_lines(row):
    """Return the stripped lines of a gzipped download, or None if it is unreadable."""
    if row["http_status"] != 200 or not row["body"]:
        return None
    try:
        return [
            line.strip(WHITE_SPACE)
            for line in split_lines(gzip.decompress(row["body"]).decode())
        ]
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def parse_manifest_entries(files):
    for url, row in files.items():
        if url.endswith(".paths.gz"):
            url_parts = urlsplit(url)
            for entry_no, path in enumerate(
                filter(None, read_gzip_lines(row) or []), 1
            ):
                yield url, entry_no, f"{url_parts.scheme}://{url_parts.netloc}/{path}"


def manifest_text_job(data_dir):
    files = web_files(data_dir)
    for manifest_url, entry_no, url in parse_manifest_entries(files):
        if entry_no == 1 and url in files:
            for line_no, line in enumerate(read_gzip_lines(files[url]) or [], 1):
                yield manifest_url, url, line_no, line


def manifest_entry_audit(data_dir):
    files = web_files(data_dir)
    for manifest_url, entry_no, url in parse_manifest_entries(files):
        lines = read_gzip_lines(files[url]) if url in files else None
        if lines is None:
            status = "unreadable" if url in files else "missing"
            yield manifest_url, entry_no, url, status, None, None, None
        else:
            yield manifest_url, entry_no, url, "ok", len(lines), lines.count(""), sum(
                map(len, lines)
            )
