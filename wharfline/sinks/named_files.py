"""Write one file per download, archive member, JSON document or page to a `Landing`.

Each writer returns a manifest DataFrame with the output paths. Writes are lazy: they happen when
the manifest is evaluated.
"""

import csv
import functools
import io
import itertools
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from wharfline.functions.paths import file_stem
from wharfline.operators.expanding import expand_rows
from wharfline.operators.partitioning import repartition_if_needed
from wharfline.sinks.landing import LandedFile, Landing
from wharfline.sources.archives import DOWNLOAD, MEMBER_COLUMNS
from wharfline.sources.json_records import (
    FlatRecord,
    flatten_document,
    split_json_array,
)
from wharfline.sources.zip_members import Policy, open_archive

CSV_CHUNK_ROWS = 1000


def save_downloads(files: DataFrame, landing_zone: Landing) -> DataFrame:
    """Write each non-null ``body`` using the file name from its ``url``."""

    def save_download(url: str, body: bytes | None) -> list[LandedFile]:
        return [] if body is None else [landing_zone.put(url, url, [body])]

    manifest_schema = "path string, size bigint, sha256 string, renamed boolean"
    return expand_rows(files, save_download, ["url", "body"], manifest_schema, ["url"])


def extract_members(
    archives: DataFrame,
    policy: Policy,
    landing_zone: Landing,
    keep: Sequence[str] = ("url",),
) -> DataFrame:
    """Extract the archive members selected by `policy` and write them unchanged.

    Returns one row per extracted member, with its path, size and SHA-256, or a single ``problem``
    row for an archive that could not be extracted.
    """
    manifest_schema = (
        "path string, member_bytes bigint, member_sha256 string, renamed boolean"
    )
    output_schema = f"{MEMBER_COLUMNS}, {manifest_schema}"

    def extract_archive(
        url: str, http_status: int | None, body: bytes | None
    ) -> Iterator[tuple]:
        members, problem, error = open_archive(http_status, body, policy)
        if problem:
            yield problem, error, None, None, None, None, None, None
        for member in members:
            landed_file = landing_zone.put(
                f"{member.number}:{url}", member.name, member.chunks()
            )
            yield None, None, member.number, member.name, *landed_file

    return expand_rows(
        repartition_if_needed(archives, "url"),
        extract_archive,
        ["url", *DOWNLOAD],
        output_schema,
        keep,
    )


def convert_to_csv(documents: DataFrame, landing_zone: Landing) -> DataFrame:
    """Write each JSON document that flattens to at least one column to a CSV file named after it.

    Returns one row per document: its output ``path`` and ``renamed`` flag, or the reason it was
    ``rejected``.
    """

    def convert_document(file_path: str, stem: str, body: str) -> Iterator[tuple]:
        # Large arrays are flattened twice (header, then rows) to avoid holding every record in
        # memory. A small document is a single block, so its second pass hits the cache.
        flatten = functools.lru_cache(maxsize=1)(flatten_document)
        blocks = [block for _, block in split_json_array(body)]

        def iter_records() -> Iterator[FlatRecord]:
            return (record for block in blocks for record in flatten(block)[0])

        header = list(
            dict.fromkeys(name for record in iter_records() for name in record)
        )
        if not header:
            yield None, None, flatten(blocks[0])[1]
            return
        rows = (
            [record.get(name, (None, None))[1] for name in header]
            for record in iter_records()
        )
        content = csv_chunks(itertools.chain([header], rows))
        landed_file = landing_zone.put(file_path, f"{stem}.csv", content)
        yield landed_file.path, landed_file.renamed, None

    documents_with_stem = repartition_if_needed(documents, "file_path").withColumn(
        "stem", file_stem("file_path")
    )
    manifest_schema = "path string, renamed boolean, rejected string"
    return expand_rows(
        documents_with_stem,
        convert_document,
        ["file_path", "stem", "body"],
        manifest_schema,
        ["file_path"],
    )


def save_tables(tables: DataFrame, landing_zone: Landing) -> DataFrame:
    """Write each table from `extract_page_tables` as CSV and return its row with a ``path``."""

    def save_table(
        page_url: str, headers: list[str], rows: list[list[str]]
    ) -> Iterator[tuple]:
        yield (
            landing_zone.put(
                page_url, "table.csv", csv_chunks([headers, *filter(None, rows)])
            ).path,
        )

    input_columns = ["page_url", "headers", "rows"]
    return expand_rows(
        tables, save_table, input_columns, "path string", keep=input_columns
    )


def csv_chunks(rows: Iterable[Sequence[str | None]]) -> Iterator[bytes]:
    """Serialize rows as UTF-8 CSV in chunks of up to `CSV_CHUNK_ROWS` rows."""
    rows = iter(rows)
    while chunk := list(itertools.islice(rows, CSV_CHUNK_ROWS)):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(chunk)
        yield buffer.getvalue().encode()
