"""Compression-based language identification.

A sample of each language serves as a raw-content dictionary for zstandard. A text is compressed
with each dictionary and assigned the language with the smallest output. The prediction is rejected
if the runner-up is close, which indicates that the text is too short, mixed-language or in an
unknown language.
"""

from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from wharfline.llm.batches import map_texts, build_struct_array, sanitise_utf8

UNDETERMINED = "und"

COMPRESSION_LEVEL = 6
# Texts are compressed in segments of this size. Otherwise a long text would mostly back-reference
# itself instead of the dictionary, and its margin would shrink as its length grows.
SEGMENT_BYTES = 4096
# Smoothing term in the margin's denominator, so that a byte saved on a short text counts little.
MARGIN_PRIOR_BYTES = 64

_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def train_dictionaries(
    labelled: DataFrame,
    sample_texts: int = 512,
    dictionary_bytes: int = 1 << 18,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` from rows whose ``text`` contains a letter.

    Texts are sampled by hash, so duplicates count once and partitioning does not affect the sample.

    Args:
        sample_texts: the maximum number of texts sampled per language. Each contributes an excerpt
            from its middle.
        dictionary_bytes: the maximum size of a dictionary in bytes.
        max_languages: the maximum number of dictionaries, ordered by descending row count.
    """
    df = labelled.select(
        sanitise_utf8("lang").alias("lang"), sanitise_utf8("text").alias("text")
    )
    df = df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    df = df.withColumn("lot", xxhash64("text"))
    keys = (
        df.groupBy("lang", pmod("lot", lit(sample_texts)))
        .agg(F.min("lot").alias("lot"), count("*").alias("rows"))
        .groupBy("lang")
        .agg(collect_list("lot").alias("lots"), F.sum("rows").alias("rows"))
        .orderBy(desc("rows"), "lang")
        .limit(max_languages)
    )
    # Allow each excerpt 1.5 times an equal share of the dictionary to compensate for short texts.
    excerpt_len = ceil(1.5 * dictionary_bytes / size("lots")).cast("int")
    keys = keys.select(
        "lang", "rows", excerpt_len.alias("share"), explode("lots").alias("lot")
    )
    excerpt = expr(
        "substring(text, int(greatest(length(text) - share, 0) / 2) + 1, share)"
    )
    sample = df.join(broadcast(keys), ["lang", "lot"]).select(
        "rows", "lang", "lot", excerpt
    )
    excerpts: dict[str, list[str]] = {}
    for _, lang, _, text in sorted(
        sample.distinct().collect(), key=lambda r: (-r.rows, *r[1:])
    ):
        excerpts.setdefault(lang, []).append(text)
    return {
        lang: _normalise_text(" ".join(texts))[:dictionary_bytes]
        for lang, texts in excerpts.items()
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each full ``text``, one row per input row, including duplicates.

    A text that is null, empty or has no letters is `UNDETERMINED`, scores 0 and is rejected, as is
    every text if there are no dictionaries. Ties resolve to the first dictionary and are also
    rejected. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``; ``lang_pred``; ``score``, the fraction of bytes saved relative to the runner-up,
        from 0 to 1; and ``rejected``, whether the score is below `min_margin`.
    """
    prediction = _predict_language(dictionaries, min_margin).alias("verdict")
    return documents.select("doc_id", prediction).select("doc_id", "verdict.*")


def filter_identified_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return the rows that `identify_languages` does not reject, with all their columns."""
    return documents.filter(~_predict_language(dictionaries, min_margin)["rejected"])


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    classify = _LanguageClassifier(dictionaries, min_margin).classify
    return map_texts(
        classify, "lang_pred string, score double, rejected boolean", "text"
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self._dictionaries = dict(dictionaries)
        self._min_margin = min_margin

    def classify(self, texts: pa.Array) -> pa.Array:
        languages, margins, rejected = zip(*map(self._classify, texts.to_pylist()))
        return build_struct_array(lang_pred=languages, score=margins, rejected=rejected)

    def _classify(self, text: str | None) -> tuple[str, float, bool]:
        if not (self._dictionaries and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0, True
        data = _normalise_text(text)
        segments = [
            data[i : i + SEGMENT_BYTES] for i in range(0, len(data), SEGMENT_BYTES)
        ]
        sizes = [
            sum(map(len, map(codec.compress, segments))) for codec in self._compressors
        ]
        best_index = min(range(len(self._dictionaries)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        runner_up_size = min(sizes)
        margin = max(runner_up_size - best_size, 0) / (
            runner_up_size + MARGIN_PRIOR_BYTES
        )
        return list(self._dictionaries)[best_index], margin, margin < self._min_margin

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        contents = list(self._dictionaries.values())
        # Use the same settings for every compressor so that only the dictionaries differ.
        settings = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            source_size=SEGMENT_BYTES,
            dict_size=max(map(len, contents)),
        )
        compressors = []
        for content in contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=settings)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=settings
                )
            )
        # With only one language, compare against a baseline that uses no dictionary.
        if len(compressors) == 1:
            compressors.append(zstandard.ZstdCompressor(compression_params=settings))
        return compressors


def _normalise_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which all languages share."""
    return b" ".join(text.lower().encode().translate(_ASCII_LETTERS_ONLY).split())
