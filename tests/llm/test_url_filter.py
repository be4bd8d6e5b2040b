"""Tests for longest-match rules and model predictions on unseen URLs. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import crc32

from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, read_table_rows
from wharfline.llm.queries import URL_RULES, classify_page_urls
from wharfline.llm.url_filter import classify_urls, create_seed_urls, train_url_model


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(create_seed_urls(spark))


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def test_url_parsing_and_rule_matching(spark, model):
    cases = {
        "http://A.Example.ORG/es/1?q#f": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "http://casino.example.com/fr": ("casino.example.com", "/fr", None, "block"),
        "x://com/de/a://b\nc": ("com", "/de/a://b\nc", "com/de/", "block"),
        "http://library.example.org?x=/es/": ("library.example.org", "", None, "allow"),
        "http://MUSÉE.org:80/history": ("musÉe.org:80", "/history", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = classify_urls(pages(spark, enumerate(cases)), model, URL_RULES).drop(
        "block_probability"
    )
    assert_same_rows(df, [(n, *case) for n, case in enumerate(cases.values())])


def test_model_cross_validation_accuracy(spark):
    labelled_df = create_seed_urls(spark)
    num_correct = 0
    for fold in range(5):
        is_held_out = crc32("url") % 5 == fold
        test_df = labelled_df.filter(is_held_out).selectExpr(
            "verdict AS page_id", "url"
        )
        predictions_df = classify_urls(
            test_df, train_url_model(labelled_df.filter(~is_held_out))
        )
        num_correct += predictions_df.filter("verdict = page_id").count()
    assert num_correct >= 0.8 * labelled_df.count()


def test_training_skips_null_and_duplicate_rows_and_requires_both_classes(spark, model):
    invalid_df = spark.createDataFrame(
        [(None, "block"), ("http://a/", None)], ["url", "verdict"]
    )
    retrained = train_url_model(
        create_seed_urls(spark).union(create_seed_urls(spark)).union(invalid_df)
    )
    assert (retrained.weights == model.weights).all()
    for labelled_df, max_urls in ((invalid_df, 10), (create_seed_urls(spark), 1)):
        with pytest.raises(ValueError, match="both verdicts"):
            train_url_model(labelled_df, max_urls=max_urls)


def test_classifies_all_edge_case_and_duplicate_urls(spark, model):
    pages_df = pages(
        spark, [(None, f"http://{text}/{text}") for text in EDGE_CASE_TEXTS * 2]
    )
    actual = classify_urls(pages_df, model).collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.block_probability <= 1 and row.rule is None for row in actual)


def test_classifies_sample_pages_without_shuffle(spark, sample_dir):
    df = classify_page_urls(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(df)
    assert df.count() == len(read_table_rows(sample_dir, "pages"))
    assert {row.verdict for row in df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }


def test_empty_input_returns_no_rows(spark, model):
    assert not classify_urls(pages(spark, []), model, URL_RULES).collect()
