"""Tests for column expressions, checked against the standard library and published examples."""

import csv
import io
import itertools
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct, transform

from tests.brute_force.values import to_date, to_time
from tests.support import evaluate
from wharfline.functions import dates, markup, parsing, paths, text, urls
from wharfline.functions.delimited import count_fields, split_fields

# Base URL and reference resolution examples from RFC 3986, section 5.4.
BASE_URL = "http://a/b/c/d;p?q"
RESOLVED_URLS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
}


def records_strategy(alphabet):
    fields = st.text(alphabet, max_size=5)
    return st.lists(st.lists(fields, min_size=2, max_size=4), min_size=25, max_size=25)


def to_csv(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    records_strategy(",|\"' a\N{BICYCLE}"),
    st.sampled_from(",|\t"),
    st.sampled_from("\"'"),
)
def test_split_fields_round_trips_csv_records(spark, records, separator, quote):
    lines = to_csv(records, delimiter=separator, quotechar=quote).splitlines()
    expr = struct(
        split_fields("v", separator, quote), count_fields("v", separator, quote)
    )
    assert evaluate(spark, expr, lines) == [(record, len(record)) for record in records]


def test_resolve_url_matches_rfc_3986(spark):
    assert evaluate(spark, urls.resolve_url(lit(BASE_URL), "v"), RESOLVED_URLS) == list(
        RESOLVED_URLS.values()
    )


@pytest.mark.parametrize(
    ("parse", "expected", "sound"),
    [
        (parsing.parse_date, to_date, "2020-02-19"),
        (parsing.parse_timestamp, to_time, "2020-02-19 10:20:30"),
    ],
)
def test_parser_matches_reference_on_two_character_mutations(
    spark, parse, expected, sound
):
    texts = [
        sound[:a] + first + sound[a + 1 : b] + second + sound[b + 1 :]
        for a, b in itertools.combinations(range(len(sound)), 2)
        for first, second in itertools.product("03-+:. TZ", repeat=2)
    ]
    assert evaluate(spark, parse("v"), texts) == list(map(expected, texts))


def test_parse_timestamp_rejects_other_formats_of_same_length(spark):
    texts = [
        "02020-2-19 10:20:30",
        "2020-02-19 1:2:3+01",
        "2020-2-1 1:2:3+1:00",
        "2020-02-19 1:20:3.5",
    ]
    assert evaluate(spark, parsing.parse_timestamp("v"), texts) == [None] * len(texts)


def test_parse_http_date_requires_exact_format(spark):
    cases = {
        "Sun, 12 Mar 2023 02:30:07 GMT": datetime(2023, 3, 12, 2, 30, 7),
        "Tue, 31 Dec 2024 23:59:59 GMT": datetime(2024, 12, 31, 23, 59, 59),
        "Fri, 30 Feb 2024 15:45:07 GMT": None,
        "Fri, 19 Jan 2024 15:45:07 CET": None,
        "Friday, 19-Jan-24 15:45:07 GMT": None,
        None: None,
    }
    assert evaluate(spark, parsing.parse_http_date("v"), cases) == list(cases.values())


def test_durations_and_hours_ignore_dst_transitions(spark):
    start = dates.timestamp_literal("2023-03-12 01:30")
    end = parsing.parse_timestamp("v")
    expr = struct(dates.seconds_between(start, end), dates.hour_start(end))
    assert evaluate(spark, expr, ["2023-03-12 02:45:10"]) == [
        (4510, datetime(2023, 3, 12, 2))
    ]


def test_january_first_can_fall_in_previous_iso_year(spark):
    day = parsing.parse_date("v")
    parts = struct(dates.iso_year(day), dates.iso_weekday(day), dates.week_start(day))
    assert evaluate(spark, parts, ["2023-01-01"]) == [(2022, 7, date(2022, 12, 26))]


def test_file_names_and_stems(spark):
    names = struct(paths.file_name("v"), paths.file_stem("v"), paths.archive_stem("v"))
    assert evaluate(spark, names, ["x.y/a.v2.csv.zip", "a", "x/"]) == [
        ("a.v2.csv.zip", "a", "a.v2"),
        ("a", "a", "a"),
        ("", "", ""),
    ]


def test_hash_key_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [(None, ""), ("", None), ("", ""), ("null", "")]
    pairs += [("ab", "c"), ("a", "bc"), ('a","b', "")]
    keys_df = spark.createDataFrame(pairs, "a string, b string").select(
        text.hash_key("a", "b")
    )
    assert keys_df.distinct().count() == len(pairs)


def test_decoding_attribute_entities_preserves_query_strings(spark):
    encoded = ["?a=1&copy=2&amp;b=&#65;&lt;", "plain", None]
    decoded = evaluate(spark, markup.decode_entities("v", in_attribute=True), encoded)
    assert decoded == ["?a=1&copy=2&b=A<", "plain", None]


def test_parses_table_cells_without_end_tags(spark):
    cells = transform(markup.elements("v", "td", "tr|table"), markup.inner_text)
    page = "<table><tr><td>a<td>b<tr><td>c</table>after"
    assert evaluate(spark, cells, [page]) == [["a", "b", "c"]]


def test_finds_link_at_end_of_large_malformed_html(spark):
    page = "<b c='d'>< <!-- - -->" * 100_000 + "<a href=last.csv>"
    hrefs = transform(
        markup.elements("v", "a"), lambda a: markup.extract_attribute(a, "href")
    )
    assert evaluate(spark, hrefs, [page]) == [["last.csv"]]
