"""Synthetic texts and DataFrames for the tests."""

import zlib
from collections.abc import Iterable, Mapping, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic edge cases: null/empty text, unusual whitespace, Unicode, special tokens and long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " \n\t\r\v\f ",
    "  two  spaces   and a tail  ",
    "it's\nthey'll\n\n  go.\r\nOn\n",
    "café straße\xa0 no\N{EM SPACE} break\x85 x\N{IDEOGRAPHIC SPACE}  y",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}İstanbul ΟΔΟΣ",
    "日本語のテキスト、空白なし。😀🧑‍🚀 привет",
    "nul\0byte \x1c\x1f 12345 6.7e8",
    f"a non-character {chr(0xFDD0)} within",
    "before <|endoftext|> after <s> <0x41>",
    "x" * 30_000,
    "a long text of many words " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id item row n count lot lane digest mentions spans edits verdict judgement signature findings
    kept ids length start host rule n_links _salt""".split()

_SYLLABLES = {
    "aa": "th er in on an re st ing ed ly nd wh ble".split(),
    "bb": "sch ung keit ä ü ver ge ei pf tz ber lich".split(),
    "cc": "ció mos ña que do ja ll rr ue ado í ez".split(),
}


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language; about a third of the words are common monosyllables."""
    rng = Random(seed)
    syllable_counts = rng.choices([1, 2, 3], k=num_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``lang``, plus conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def checksum(token_ids: Sequence[int]) -> int:
    """Return the CRC-32 of the token IDs encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def find_connected_components(adjacency: Mapping[int, set[int]]) -> list[tuple]:
    """Return each node's ID, degree, component ID (the minimum node ID) and whether the IDs match."""
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return [
        (n, len(neighbors), component_ids[n], component_ids[n] == n)
        for n, neighbors in adjacency.items()
    ]
