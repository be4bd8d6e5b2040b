"""Classify URLs as allowed or blocked using rules, falling back to a trained model.

The model is a logistic regression on hashed character n-grams of the host and path. It does not
rely on a blocklist, so it also detects unseen hosts whose names resemble known bad ones.
"""

import csv
import string
from collections.abc import Mapping
from functools import partial
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from wharfline.llm.batches import (
    map_texts,
    slice_by_size,
    to_utf8_buffers,
    sanitise_utf8,
)
from wharfline.llm.logistic import SparseFeatures, LogisticModel, softmax

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 22
# Chunk size for feature extraction, in bytes of URL data.
BYTES_PER_CHUNK = 1 << 18

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Common subdomains, leading language codes and page extensions appear on all kinds of sites.
# Strip them to avoid learning spurious correlations from a small training set.
_NEUTRAL_TOKENS_PATTERN = r"^(www|m|blog)\.|^/[a-z]{2}/|\.(html?|php)$"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def create_seed_urls(spark: SparkSession) -> DataFrame:
    """Return a small synthetic training set for users who have no labelled URLs yet.

    Blocked examples cover gambling, pharmacy spam, adult sites, trackers, link farms, piracy and
    phishing.
    """
    seed_file = resources.files(__package__) / "data" / "labelled_urls.csv"
    rows = csv.DictReader(seed_file.read_text(encoding="utf-8").splitlines())
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def train_url_model(
    labelled_df: DataFrame, max_urls: int = 20_000, penalty: float = 1e-4
) -> LogisticModel:
    """Train a classifier on the ``url`` column, with ``verdict`` (`ALLOW` or `BLOCK`) as the label.

    Rows with any other label or a null URL are dropped, and the rest are deduplicated.

    Args:
        max_urls: maximum number of training rows. Larger inputs are sampled by lowest hash.
    """
    valid_df = labelled_df.filter(isnotnull("url") & col("verdict").isin(ALLOW, BLOCK))
    distinct_df = valid_df.select(*_extract_host_and_path(), "verdict").distinct()
    sample = (
        distinct_df.orderBy(xxhash64("host", "path", "verdict"))
        .limit(max_urls)
        .toArrow()
    )
    hosts, paths, verdicts = (column.combine_chunks() for column in sample.columns)
    if len(verdicts.unique()) < 2:
        raise ValueError("a URL model needs examples of both verdicts")
    labels = pc.equal(verdicts, BLOCK).cast(pa.int8()).to_numpy()
    return LogisticModel.fit(_features(hosts, paths), labels, 2, penalty)


def classify_urls(
    pages_df: DataFrame,
    model: LogisticModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
    id_column: str = "page_id",
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked, without deduplicating or shuffling.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. Neither is truncated. Both are empty if
    the URL is null or has no ``://``, in which case the prediction depends only on the model's
    bias. Other columns are ignored, and empty input produces empty output.

    Args:
        rules: model overrides, mapping a host and path prefix such as ``example.org/en/`` to a
            verdict. A rule matches its host and all subdomains when the path has that prefix. The
            longest rule takes precedence, with ties broken by the longer host. Rules are inlined
            in the query plan, so they scale to hundreds of entries, not millions.
        threshold: probability above which the model blocks a URL.

    Returns:
        A DataFrame with `id_column`, ``host``, ``path``, the matched ``rule`` (or null),
        ``verdict`` and the model's ``block_probability``.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"the verdict of a rule is {ALLOW} or {BLOCK}")
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    rule_matches = [when(_matches_rule(rule), rule) for rule in rules_by_priority]
    matched_rule = coalesce(*rule_matches, lit(None).cast("string"))
    probability = map_texts(
        partial(_predict_block_probabilities, model), "double", "path", "host"
    )
    scored_df = pages_df.select(id_column, *_extract_host_and_path()).withColumns(
        {"rule": matched_rule, "block_probability": probability}
    )
    blocked_by_rule = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = when(isnull("rule"), col("block_probability") > threshold).otherwise(
        blocked_by_rule
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return scored_df.select(
        id_column, "host", "path", "rule", verdict, "block_probability"
    )


def _extract_host_and_path() -> list[Column]:
    url = coalesce(sanitise_utf8("url"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowercase_host.alias("host"), path.alias("path")]


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    host_matches = (col("host") == host) | col("host").endswith(f".{host}")
    return host_matches & col("path").startswith(slash + path)


def _predict_block_probabilities(
    model: LogisticModel, paths: pa.Array, hosts: pa.Array
) -> pa.Array:
    sizes = pc.add(pc.binary_length(hosts), pc.binary_length(paths)).to_numpy()
    batches = (
        _features(hosts[rows], paths[rows])
        for rows in slice_by_size(sizes, BYTES_PER_CHUNK)
    )
    return pa.array(
        np.concatenate([softmax(model.logits(batch))[:, 1] for batch in batches])
    )


def _features(hosts: pa.Array, paths: pa.Array) -> SparseFeatures:
    """Extract hashed n-gram features from hosts and paths.

    Each part is normalized to unit length so that a long path cannot dominate the host. All
    non-letters act as word separators, so a word produces the same features in a path as in a
    host. Digits and matches of `_NEUTRAL_TOKENS_PATTERN` are removed.
    """
    rows, columns, values = [], [], []
    for part in (hosts, paths):
        part = pc.replace_substring_regex(
            pc.utf8_lower(part), _NEUTRAL_TOKENS_PATTERN, " "
        )
        part = pc.binary_join_element_wise("", part.cast(pa.string()), "", " ")
        data, offsets = to_utf8_buffers(pc.replace_substring_regex(part, r"\PL+", " "))
        sizes = np.diff(offsets)
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        for length in NGRAM_LENGTHS:
            starts = np.flatnonzero(
                np.arange(len(data)) + length <= offsets[1:][row_indices]
            )
            ngrams = sum(
                data[starts + i].astype(np.uint64) << 8 * i for i in range(length)
            )
            rows.append(row_indices[starts])
            columns.append(
                (ngrams * _HASH_MULTIPLIER >> 64 - HASH_BITS).astype(np.int64)
            )
            values.append((len(NGRAM_LENGTHS) * sizes[row_indices[starts]]) ** -0.5)
    return SparseFeatures(len(hosts), *map(np.concatenate, (rows, columns, values)))
