"""Tests that quality metrics match a pure-Python reference and only low-quality text is rejected."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, read_table_rows
from wharfline.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
    build_language_profiles,
)
from wharfline.llm.queries import quality_verdicts

CLEAN_DOCUMENTS = [
    (n, generate_text(200, n, lang), lang) for n, lang in enumerate(["aa", "bb"] * 15)
]


def plain_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text or "")
    lines = list(filter(split_words, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    distances = jensen_shannon_distance(
        np.array([[5, 0], [0, 3], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.5579], abs=1e-4)


def test_computes_metrics_and_classifies_sample_documents(
    spark, sample_dir, sample_documents
):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    expected = ((row["doc_id"], *plain_counts(row["text"])) for row in sample_documents)
    assert_same_rows((row[:7] for row in results_by_id.values()), expected)
    labelled_results = (
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(sample_dir, "labels")
    )
    confusion_matrix = Counter(
        (label, row.kept) for row, label in labelled_results if not row.base_failed
    )
    assert not confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]


def test_computes_metrics_for_edge_case_and_duplicate_texts(spark):
    half_repeated = " ".join(["z"] * 25 + list(map(str, range(25))))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na\r\n<#>",
        "a a a a",
        "a b c x a b",
        half_repeated,
    ] * 2
    actual = evaluate_quality(
        documents(spark, [(None, text) for text in texts])
    ).collect()
    assert_same_rows((row[1:7] for row in actual), map(plain_counts, texts))
    assert [row.n_words for row in actual if row.kept] == [50, 50]


def test_language_profiles_match_clean_text_word_frequencies(spark):
    rows = [
        *CLEAN_DOCUMENTS,
        (50, "#### " * 99, "aa"),
        (51, generate_text(60, 1, "cc"), "cc"),
    ]
    profiles = build_language_profiles(documents(spark, rows))
    assert [profile.lang for profile in profiles] == ["aa", "bb"]
    word_counts = Counter(
        " ".join(text for _, text, lang in CLEAN_DOCUMENTS if lang == "aa").split()
    )
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:24]
    assert profiles[0].words == top_words
    assert profiles[0].word_shares[:-1] == pytest.approx(
        [word_counts[word] / 3000 for word in top_words]
    )


def test_low_quality_texts_get_expected_rejection_reasons(spark):
    # The low-quality examples are synthetic.
    cases = {
        100: (generate_text(200, 100).upper(), "aa", "unusual_characters"),
        101: (generate_text(200, 101).replace(" ", "$$$ "), "aa", "unusual_characters"),
        102: (
            " ".join(w for w in generate_text(900, 102).split() if len(w) > 5),
            None,
            "unusual_words",
        ),
        103: ("buy it now " * 40, "aa", "repetitive"),
        104: (generate_text(49, 104), "aa", "too_short"),
        105: (generate_text(50, 105), "aa", None),
        106: (generate_text(90, 106, "bb"), None, None),
        107: (generate_text(90, 107, "bb"), "aa", None),
        108: (generate_text(400, 108, "cc"), "cc", None),
    }
    docs_df = documents(
        spark,
        CLEAN_DOCUMENTS + [(n, text, lang) for n, (text, lang, _) in cases.items()],
    )
    reasons = {
        row.doc_id: row.reason
        for row in evaluate_quality(docs_df).filter("NOT kept").collect()
    }
    assert reasons == {n: reason for n, (_, _, reason) in cases.items() if reason}
    assert_same_rows(
        filter_by_quality(docs_df),
        (row for row in docs_df.collect() if row[0] not in reasons),
    )


def test_distinguishes_short_rare_word_list_from_short_prose(spark):
    # The word list is synthetic.
    rare_words = [word for word in generate_text(900, 1).split() if len(word) > 5][:55]
    short_docs = [(n, generate_text(50, n), "aa") for n in range(101, 300)]
    docs_df = documents(
        spark, [*CLEAN_DOCUMENTS, (100, ", ".join(rare_words), "aa"), *short_docs]
    )
    rejected_df = (
        evaluate_quality(docs_df).filter("NOT kept").select("doc_id", "reason")
    )
    assert_same_rows(rejected_df, [(100, "unusual_word_mix")])


@pytest.mark.parametrize(
    "copied",
    [generate_text(120, 7), generate_text(120, 7).replace(" ", " | ")],
    ids=len,
)
def test_retains_clean_documents_when_half_the_corpus_is_duplicates(spark, copied):
    docs_df = documents(
        spark, CLEAN_DOCUMENTS + [(None, copied, "aa")] * len(CLEAN_DOCUMENTS)
    )
    assert filter_by_quality(docs_df).dropna(subset="doc_id").count() == len(
        CLEAN_DOCUMENTS
    )


def test_empty_input_returns_no_rows(spark):
    assert not evaluate_quality(documents(spark, [])).collect()
