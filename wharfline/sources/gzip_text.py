"""Read lines from gzip-compressed text downloads (``url``, ``http_status``, ``body``)."""

import gzip
import io
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring, when

from wharfline.functions.text import strip
from wharfline.operators.expanding import expand_rows
from wharfline.operators.partitioning import repartition_blocks, repartition_if_needed
from wharfline.sources.line_blocks import BLOCK_COLUMNS, explode_lines, line_blocks
from wharfline.sources.tables import HTTP_OK

GZIP_MAGIC = b"\x1f\x8b"


def select_gzip_downloads(files: DataFrame) -> DataFrame:
    """Select the columns `read_gzip_lines` needs, nulling non-gzip bodies to avoid shuffling them."""
    body = when(substring("body", 1, 2) == lit(GZIP_MAGIC), col("body"))
    return files.select("url", "http_status", body.alias("body"))


def read_gzip_blocks(files: DataFrame) -> DataFrame:
    """Decompress files into blocks of lines. An unreadable or empty file yields a null block.

    A file is ``readable`` if its request succeeded and its body is a complete gzip stream of valid
    UTF-8.
    """
    schema = f"readable boolean, {BLOCK_COLUMNS}"
    blocks = expand_rows(
        repartition_if_needed(files, "url"),
        _decompress,
        ["http_status", "body"],
        schema,
        ["url"],
    )
    return repartition_blocks(blocks, "url", "first_line_no")


def extract_stripped_lines(blocks: DataFrame) -> DataFrame:
    """Explode `read_gzip_blocks` output into ``line_no`` and a whitespace-stripped ``line``."""
    return explode_lines(blocks).withColumn("line", strip("line"))


def _decompress(http_status: int | None, body: bytes | None) -> Iterator[tuple]:
    def read_blocks() -> Iterator[tuple[int, str]]:
        return line_blocks(gzip.open(io.BytesIO(body), "rt", encoding="utf-8"))

    if http_status != HTTP_OK or not body:
        yield False, None, None
        return
    # Corruption may only surface at the end, so validate the whole file before yielding any lines.
    block_count, last_block = 0, (None, None)
    try:
        for last_block in read_blocks():
            block_count += 1
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        yield False, None, None
        return
    for block in read_blocks() if block_count > 1 else [last_block]:
        yield True, *block
