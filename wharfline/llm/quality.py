"""Quality filtering based on character-class and common-word distributions.

A reference profile is built for each language from the prose in the corpus itself: the relative
frequencies of the `CHARACTER_CLASSES` and of its most common words. Each text is compared with the
nearest profile by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint). Short texts are
noisy, so there are two safeguards: texts below a minimum length are not compared, and for the rest
the threshold is widened by the expected sampling noise. That margin is large for the word histogram
with its many bins, so words are also compared using just two bins: common and other.
"""

import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from wharfline.llm.batches import (
    map_batches,
    map_texts,
    split_words,
    build_struct_array,
    iter_text_slices,
    sanitise_utf8,
)

SEPARATORS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "separator",
    "symbol",
    "emphasis",
    "punctuation",
    "other",
)
# Maps a Unicode category, or its first letter, to a character class.
_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}
# Words are lowercased and trimmed of these characters before comparison.
_WORD_STRIP_CHARS = string.punctuation + "«»„“”‘’¿¡…"

_QUALITY_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, char_distance double, word_distance double, reason string"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and settings for building language profiles.

    Attributes:
        min_words: texts with fewer words fail and are not compared with any profile.
        max_repeat_percent: maximum percentage of words that belong to repeated trigrams.
        max_char_distance: maximum character-class distance for a long text.
        max_joint_distance: maximum combined word and character-class distance for a long text.
        chance_allowance: extra divergence allowed, as a multiple of the expected sampling noise.
        common_words: number of words in a profile; all others share one bin.
        prose_letter_share: minimum ratio of letters to word characters for a text to be profiled.
        min_reference_words: minimum number of prose words required to build a language's profile.
        max_languages: maximum number of profiles sent to tasks, preferring those with most prose.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_joint_distance: float = 0.3
    chance_allowance: float = 2.5
    common_words: int = 24
    prose_letter_share: float = 0.9
    min_reference_words: int = 2000
    max_languages: int = 256


class LanguageProfile(NamedTuple):
    """A language's reference distributions. The last `word_shares` bin covers all other words."""

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageProfile] | None = None,
) -> DataFrame:
    """Evaluate the quality of each full ``text``. Returns one row per input row, even duplicates.

    Words are delimited by ASCII whitespace. Null and empty texts have no words, so they fail. Texts
    with a null ``lang`` are compared as usual. If a text's ``lang`` has no profile, its distances
    are null and only the base rules apply. Values exactly at a threshold pass. Other columns are
    ignored, and empty input returns no rows.

    Args:
        references: language profiles; defaults to `build_language_profiles` on these documents.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the number of characters in words; ``n_symbols``,
        the number of `SYMBOLS`; ``n_dup_lines``, the non-blank lines that duplicate an earlier one;
        ``n_repeat_words``, the words in trigrams that occur more than once;
        ``base_failed``, whether the text is too short or repetitive; ``kept``; ``char_distance``;
        ``word_distance``; and the rejection ``reason``.
    """
    quality = _build_quality_column(documents, rules, references).alias("judgement")
    return documents.select("doc_id", quality).select("doc_id", "judgement.*")


def filter_by_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageProfile] | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns. Text is never shuffled."""
    return documents.where(_build_quality_column(documents, rules, references)["kept"])


def build_language_profiles(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Profile each ``lang``, including null, from exact character and word counts of its prose."""
    sanitised = documents.select(
        sanitise_utf8("text").alias("text"), sanitise_utf8("lang").alias("lang")
    )
    partial_counts = map_batches(
        sanitised,
        partial(_count_characters_and_words, rules),
        "lang string, kind string, item string, n long",
    )
    counts = partial_counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    rank = row_number().over(
        Window.partitionBy("lang", "kind").orderBy(desc("n"), "item")
    )
    languages = (
        counts.withColumn("place", rank)
        .where(col("place") <= max(rules.common_words, len(CHARACTER_CLASSES)))
        .groupBy("lang")
        .agg(
            expr("max(if(kind = 'total', n, 0)) AS total"),
            expr("array_sort(collect_list(struct(place, kind, item, n))) AS counts"),
        )
        .where(col("total") >= max(rules.min_reference_words, 1))
        .orderBy(desc("total"), "lang")
        .limit(rules.max_languages)
    )
    profiles = []
    for lang, total, count_rows in languages.collect():
        count_by_class = {row.item: row.n for row in count_rows if row.kind == "class"}
        class_counts = np.array([count_by_class[name] for name in CHARACTER_CLASSES])
        top_words = [row for row in count_rows if row.kind == "word"][
            : rules.common_words
        ]
        word_counts = np.array(
            [*(row.n for row in top_words), total - sum(row.n for row in top_words)]
        )
        words = [row.item for row in top_words]
        profiles.append(
            LanguageProfile(
                lang, class_counts / class_counts.sum(), words, word_counts / total
            )
        )
    return profiles


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 distance between each row of `counts` and the `reference` distribution."""
    probs = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


class _TextMetrics:
    """Metrics for a batch of texts. Arrays have one entry or row per text."""

    def __init__(self, texts: pa.Array, rules: QualityRules) -> None:
        self._texts = texts.fill_null("")
        self.words = split_words(texts)
        self.plain_words = pc.utf8_trim(
            pc.utf8_lower(self.words.vocabulary), _WORD_STRIP_CHARS
        )
        self.n_words = self._per_text(self.words.owners)
        self.n_repeat_words = self._count_repeat_words()
        self.too_short = self.n_words < rules.min_words
        self.repetitive = (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.n_words
        )
        self.word_chars = self.classes.sum(axis=1) - self.characters("separator")

    @cached_property
    def classes(self) -> np.ndarray:
        """Character counts by class."""
        texts = self._texts.to_pylist()
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        charset = [*range(0x80), *pd.unique(code_points[code_points >= 0x80]).tolist()]
        class_lookup = np.zeros(max(charset) + 1, np.uint8)
        class_lookup[charset] = [
            CHARACTER_CLASSES.index(_classify_character(chr(cp))) for cp in charset
        ]
        class_ids = np.split(
            class_lookup[code_points], np.cumsum(list(map(len, texts)))[:-1]
        )
        return np.array(
            [np.bincount(ids, minlength=len(CHARACTER_CLASSES)) for ids in class_ids]
        )

    def characters(self, *classes: str) -> np.ndarray:
        """Count the characters in the given classes."""
        return self.classes[:, list(map(CHARACTER_CLASSES.index, classes))].sum(axis=1)

    def word_counts(self, vocabulary: list[str]) -> np.ndarray:
        """Count each word in `vocabulary`, with a final column for all other words."""
        n_bins = len(vocabulary) + 1
        bin_indices = pc.index_in(
            self.plain_words, pa.array(vocabulary, self.plain_words.type)
        )
        flat_indices = (
            self.words.owners * n_bins
            + bin_indices.fill_null(n_bins - 1).to_numpy()[self.words.codes]
        )
        return np.bincount(flat_indices, minlength=len(self._texts) * n_bins).reshape(
            -1, n_bins
        )

    def count_duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        line_lists = pc.split_pattern(self._texts, "\n")
        lines = line_lists.flatten()
        text_indices = pc.list_parent_indices(line_lists).to_numpy()
        is_duplicate = pd.Series(
            text_indices * len(lines) + lines.dictionary_encode().indices
        ).duplicated()
        has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
        return self._per_text(text_indices[is_duplicate.to_numpy() & has_word])

    def _count_repeat_words(self) -> np.ndarray:
        vocabulary, codes, text_indices = self.words
        starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
        trigrams = {
            "head": text_indices[starts] * len(vocabulary) + codes[starts],
            "tail": codes[starts + 1] * len(vocabulary) + codes[starts + 2],
        }
        starts = starts[pd.DataFrame(trigrams).duplicated(keep=False).to_numpy()]
        is_repeated = np.zeros(len(codes), bool)
        is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
        return self._per_text(text_indices[is_repeated])

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self._texts))


def _classify_character(character: str) -> str:
    for name, members in (
        ("separator", SEPARATORS),
        ("symbol", SYMBOLS),
        ("emphasis", "!?"),
    ):
        if character in members:
            return name
    category = unicodedata.category(character)
    return _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
        category[0], "other"
    )


def _count_characters_and_words(
    rules: QualityRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield character-class, per-word and total word counts of prose, per slice and language."""
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        metrics = _TextMetrics(chunk["text"], rules)
        n_letters = metrics.characters("lower", "upper", "caseless")
        is_prose = n_letters >= rules.prose_letter_share * metrics.word_chars
        is_prose &= ~(metrics.too_short | metrics.repetitive)
        languages = chunk["lang"].dictionary_encode(null_encoding="encode")
        lang_indices = np.where(is_prose, languages.indices, -1)
        normalised_words = metrics.plain_words.dictionary_encode()
        is_word = pc.binary_length(normalised_words.dictionary).to_numpy() > 0
        codes = normalised_words.indices.to_numpy()[metrics.words.codes]
        for lang_index in np.unique(lang_indices[is_prose]):
            lang_mask = lang_indices == lang_index
            word_counts = np.bincount(codes[lang_mask[metrics.words.owners]])
            seen_codes = np.flatnonzero(word_counts * is_word[: len(word_counts)])
            for kind, items, counts in (
                (
                    "class",
                    pa.array(CHARACTER_CLASSES),
                    metrics.classes[lang_mask].sum(axis=0),
                ),
                (
                    "word",
                    normalised_words.dictionary.take(seen_codes),
                    word_counts[seen_codes],
                ),
                ("total", pa.array([""]), word_counts.sum(keepdims=True)),
            ):
                lang = pa.repeat(languages.dictionary[lang_index], len(items))
                kinds = pa.repeat(kind, len(items))
                yield pa.record_batch(
                    {"lang": lang, "kind": kinds, "item": items, "n": counts}
                )


def _build_quality_column(
    documents: DataFrame,
    rules: QualityRules,
    references: Sequence[LanguageProfile] | None,
) -> Column:
    if references is None:
        references = build_language_profiles(documents, rules)
    return map_texts(
        partial(_evaluate_batch, rules, references),
        _QUALITY_RESULT_SCHEMA,
        "text",
        sanitise_utf8("lang"),
    )


def _evaluate_batch(
    rules: QualityRules,
    references: Sequence[LanguageProfile],
    texts: pa.Array,
    languages: pa.Array,
) -> pa.Array:
    metrics = _TextMetrics(texts, rules)
    known_langs = (
        {None, *(profile.lang for profile in references)} if references else set()
    )
    is_comparable = (
        np.array([lang in known_langs for lang in languages.to_pylist()])
        & ~metrics.too_short
    )
    char_dist, word_dist, pooled_dist = np.where(
        is_comparable, _nearest_profile_distances(metrics, references), np.nan
    )
    joint_dist = np.hypot(char_dist, word_dist)

    def exceeds_threshold(
        distance: np.ndarray, threshold: float, n_bins: int
    ) -> np.ndarray:
        # Characters within a word are correlated, so both histograms use word count as sample size.
        sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(metrics.n_words, 1))
        return distance**2 > threshold**2 + rules.chance_allowance * sampling_noise

    failures = {
        "too_short": metrics.too_short,
        "repetitive": metrics.repetitive,
        "unusual_characters": exceeds_threshold(
            char_dist, rules.max_char_distance, len(CHARACTER_CLASSES)
        ),
        "unusual_words": exceeds_threshold(
            joint_dist, rules.max_joint_distance, rules.common_words + 1
        ),
        "unusual_word_mix": exceeds_threshold(
            pooled_dist, rules.max_joint_distance, len(CHARACTER_CLASSES) + 1
        ),
    }
    reason = np.select(list(failures.values()), list(failures), "")
    return build_struct_array(
        n_words=metrics.n_words,
        word_chars=metrics.word_chars,
        n_symbols=metrics.characters("symbol"),
        n_dup_lines=metrics.count_duplicate_lines(),
        n_repeat_words=metrics.n_repeat_words,
        base_failed=metrics.too_short | metrics.repetitive,
        kept=reason == "",
        char_distance=pa.array(char_dist, mask=~is_comparable),
        word_distance=pa.array(word_dist, mask=~is_comparable),
        reason=pa.array(reason, mask=reason == ""),
    )


def _nearest_profile_distances(
    metrics: _TextMetrics, references: Sequence[LanguageProfile]
) -> np.ndarray:
    """Return each text's character, word, and combined character and pooled-word distances.

    The first two use the profile that minimises their sum. For a short text, sampling noise may
    select the wrong language, so the third is the minimum across all profiles.
    """
    nearest = np.full((3, len(metrics.n_words)), np.inf)
    for profile in references:
        word_counts = metrics.word_counts(profile.words)
        char_dist = jensen_shannon_distance(metrics.classes, profile.class_shares)
        word_dist = jensen_shannon_distance(word_counts, profile.word_shares)
        pooled_dist = jensen_shannon_distance(
            _merge_common_word_bins(word_counts),
            _merge_common_word_bins(profile.word_shares),
        )
        is_nearer = char_dist + word_dist < nearest[:2].sum(axis=0)
        nearest[:2] = np.where(is_nearer, [char_dist, word_dist], nearest[:2])
        nearest[2] = np.minimum(nearest[2], np.hypot(char_dist, pooled_dist))
    return nearest


def _merge_common_word_bins(histograms: np.ndarray) -> np.ndarray:
    """Collapse word histograms into two bins: common words and all others."""
    return np.stack([histograms[..., :-1].sum(axis=-1), histograms[..., -1]], axis=-1)
