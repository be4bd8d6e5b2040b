"""Tests that LSH Forest links and clusters match a brute-force all-pairs Jaccard comparison."""

from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
)
from tests.support import assert_same_rows
from wharfline.llm import linking
from wharfline.llm.jaccard_join import (
    LSHForest,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from wharfline.llm.queries import find_near_duplicates
from wharfline.session import settings


def brute_force_clusters(rows, threshold=0.8, size=5):
    def extract_shingles(text):
        words = (text or "").lower().encode().split()
        starts = range(max(len(words) - size + 1, 1)) if words else ()
        return {tuple(words[start : start + size]) for start in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap / (len(left) + len(right) - overlap) >= threshold

    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    return find_connected_components(
        {
            a: {b for b in shingles if a != b and is_similar(shingles[a], shingles[b])}
            for a in shingles
        }
    )


def edited(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_sample_document_clusters_match_brute_force(
    spark, sample_dir, sample_documents
):
    expected = brute_force_clusters(
        (row["doc_id"], row["text"]) for row in sample_documents
    )
    assert_same_rows(find_near_duplicates(spark, sample_dir), expected)


def test_tiling_large_clusters_preserves_all_links(spark, monkeypatch):
    rng = Random(1)
    base_text = generate_text(120, 1)
    shared_prefix = generate_text(60, 2)
    texts = [edited(base_text, rng.randrange(5), rng) for _ in range(200)]
    texts += [
        f"{shared_prefix} {generate_text(rng.randrange(3, 40), n)}" for n in range(150)
    ]
    texts += [make_numbered_words(3 * step, 3 * step + 40) for step in range(60)]
    rng.shuffle(texts)
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 32)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = cluster_by_jaccard(
            documents(spark, enumerate(texts)), LSHForest(crowd=16)
        ).collect()
    assert_same_rows(actual, brute_force_clusters(enumerate(texts)))


@pytest.mark.parametrize("broadcast_limit", [-1, 10 << 20])
def test_dense_cluster_with_noisy_duplicates_preserves_all_links(
    spark, monkeypatch, broadcast_limit
):
    rng, base_text = Random(3), generate_text(300, 3)
    texts = [base_text, *(edited(base_text, rng.randrange(9), rng) for _ in range(250))]
    texts += texts[::9]
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 32)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = cluster_by_jaccard(documents(spark, enumerate(texts))).collect()
    assert_same_rows(actual, brute_force_clusters(enumerate(texts)))


def test_clustering_without_link_counts_is_exact_and_prunes_comparisons(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingLSHForest(LSHForest):
        def compare(self, texts, rows, columns):
            comparison_count.add(len(rows) * len(columns))
            return super().compare(texts, rows, columns)

    # Alongside the near-duplicates, add pairs that are close to the cluster but only match each other.
    base_text = make_numbered_words(0, 100)
    texts = [f"{base_text} end{number}" for number in range(600)]
    texts += [
        f"{base_text} {generate_text(40, pair_id)} {suffix}"
        for pair_id in range(6)
        for suffix in "ab"
    ]
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    clusters_df = cluster_by_jaccard(
        documents(spark, enumerate(texts)), CountingLSHForest(), count_links=False
    )
    assert_same_rows(
        clusters_df,
        ((n, *rest) for n, _, *rest in brute_force_clusters(enumerate(texts))),
    )
    assert comparison_count.value < len(texts) ** 2 / 8


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        make_numbered_words(0, 8),
        make_numbered_words(0, 9),
        make_numbered_words(20, 27),
        make_numbered_words(20, 28),
    ]
    texts += ["Few Words", "few\n words"]
    actual = (
        cluster_by_jaccard(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert_same_rows(actual, brute_force_clusters(enumerate(texts)))
    assert [row.n_links for row in actual[-6:]] == [1, 1, 0, 0, 1, 1]


def test_supports_custom_threshold_and_shingle_size(spark):
    rng = Random(2)
    rows = [
        (n, edited(generate_text(40, n % 20), rng.randrange(12), rng))
        for n in range(100)
    ]
    forest = LSHForest(threshold=0.5, shingle_words=2, trees=48)
    clusters_df = cluster_by_jaccard(documents(spark, rows), forest)
    assert_same_rows(clusters_df, brute_force_clusters(rows, threshold=0.5, size=2))


def test_prefix_shortening_stops_at_bucket_size_threshold(spark):
    hash_keys = {
        1: 0x400,
        2: 0x7FF,
        3: 0x800,
        4: 0x801,
        5: 0x820,
        6: 0x820,
        7: 0x821,
        8: 0x840,
    }
    sketches_df = spark.createDataFrame(
        [(n, [key]) for n, key in hash_keys.items()], ["id", "sketch"]
    )
    candidates_df = LSHForest(crowd=2).find_meetings(sketches_df)
    assert_same_rows(candidates_df, [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5)])


def test_higher_recall_requires_shorter_prefixes():
    assert [LSHForest().depth_for(recall) for recall in (0.9, 0.999, 0.99999)] == [
        11,
        7,
        5,
    ]
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).depth_for(0.99)


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "c"),
        (3, "d"),
        (None, "a b"),
        (None, "a b"),
    ]
    docs_df = documents(spark, rows)
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        *[(None, 0, None, True)] * 2,
    ]
    assert_same_rows(cluster_by_jaccard(docs_df), expected)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert_same_rows(
        (row[:1] for row in deduplicated_rows), [(1,), (3,), (None,), (None,)]
    )
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert not cluster_by_jaccard(documents(spark, [])).collect()
