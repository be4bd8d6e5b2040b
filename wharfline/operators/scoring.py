"""A naive Bayes classifier, trained in one aggregation and applied as a column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    get,
    greatest,
    least,
    lit,
    posexplode,
)


def fit_naive_bayes(
    training_df: DataFrame, label_col: str, feature_cols: Sequence[str], num_levels: int
) -> Column:
    """Fit a naive Bayes model and return an expression for the probability of a true label.

    Features are categorical, encoded from 0 to `num_levels` - 1. Only counts are collected to the
    driver, one row per feature and level. Additive smoothing gives each level a pseudocount of one
    positive example, plus negatives in proportion to the class prior. Rare or unseen levels
    therefore contribute little or no evidence, however imbalanced the classes are.
    """
    clamped_features = [
        least(greatest(name, lit(0)), lit(num_levels - 1)) for name in feature_cols
    ]
    exploded = training_df.select(
        label_col, posexplode(array(*clamped_features)).alias("feature", "level")
    )
    counts = exploded.groupBy("feature", "level").agg(
        count_if(label_col), count_if(~col(label_col))
    )
    positives, negatives = np.zeros((2, len(feature_cols), num_levels))
    for feature, level, positive_count, negative_count in counts.collect():
        positives[feature, level], negatives[feature, level] = (
            positive_count,
            negative_count,
        )

    prior_odds = (positives[0].sum() + 1) / (negatives[0].sum() + 1)
    log_likelihood_ratios = np.log((positives + 1) / (negatives * prior_odds + 1))
    terms = (
        get(lit(weights), level)
        for weights, level in zip(log_likelihood_ratios, clamped_features)
    )
    return 1 / (1 + exp(-sum(terms)) / float(prior_odds))
