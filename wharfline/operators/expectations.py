"""Declarative data quality checks. Each suite is evaluated in a single scan and aggregation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

# Row-level predicate for each expectation kind. A null result means the row is not evaluated.
EXPECTATION_KINDS: dict[str, Callable[..., Column]] = {
    "not_null": lambda value: value.isNotNull(),
    "between": lambda value, low, high: value.between(low, high),
    "not_in_set": lambda value, values: when(
        value.isNotNull(), ~value.isin(list(values))
    ),
    "pair_in_order": lambda first, second, strict=True: (
        first < second if strict else first <= second
    ),
}

ALL_PASSED_MESSAGE = "All checks passed."


@dataclass(frozen=True)
class Expectation:
    """A data quality check defined by a kind from `EXPECTATION_KINDS`, columns and parameters."""

    name: str
    kind: str
    columns: Sequence[str]
    parameters: Mapping[str, Any] = field(default_factory=dict)
    recommendation: str = ""

    def __post_init__(self) -> None:
        if self.kind not in EXPECTATION_KINDS:
            raise ValueError(
                f"{self.name}: kind {self.kind!r} is not one of {sorted(EXPECTATION_KINDS)}"
            )

    def met(self) -> Column:
        """Return a predicate that is true for passing rows and null if a required value is missing."""
        return EXPECTATION_KINDS[self.kind](*map(col, self.columns), **self.parameters)

    def alert_line(self) -> str:
        """Return the alert message to report when this check fails."""
        message = (
            f"ALERT: {self.name} ({self.kind}) failed on {', '.join(self.columns)}."
        )
        return (
            f"{message} Recommendation: {self.recommendation}"
            if self.recommendation
            else message
        )


def validate(
    df: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return row counts and a success flag per expectation, and per group if `by` is given."""
    results = [
        struct(
            lit(check.name).alias("expectation"),
            col(f"_evaluated_{index}").alias("evaluated"),
            col(f"_unexpected_{index}").alias("unexpected"),
        )
        for index, check in enumerate(suite)
    ]
    counts_df = _count_check_results(df, suite, by).select(*by, inline(array(*results)))
    unexpected_count = col("unexpected")
    return counts_df.withColumns(
        {
            "unexpected_percent": try_divide(unexpected_count * 100.0, "evaluated"),
            "success": unexpected_count == 0,
        }
    )


def summarize(
    df: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return suite statistics and an ``alert`` message, as a single row or one row per group."""

    def describe_failures(describe: Callable[[Expectation], str]) -> Column:
        descriptions = (
            when(col(f"_unexpected_{index}") > 0, describe(check))
            for index, check in enumerate(suite)
        )
        return array_compact(array(*descriptions))

    failed_checks = describe_failures(lambda check: check.name)
    success_count = len(suite) - size(failed_checks)
    statistics = [
        lit(len(suite)).alias("evaluated"),
        success_count.alias("successful"),
        size(failed_checks).alias("unsuccessful"),
        (success_count * 100.0 / len(suite)).alias("success_percent"),
    ]
    alert = when(
        size(failed_checks) > 0,
        array_join(describe_failures(Expectation.alert_line), "\n"),
    )
    return _count_check_results(df, suite, by).select(
        *by,
        *statistics,
        array_join(failed_checks, ",").alias("failed_checks"),
        to_json(struct(*statistics)).alias("statistics_json"),
        alert.otherwise(ALL_PASSED_MESSAGE).alias("alert"),
    )


def _count_check_results(
    df: DataFrame, suite: Sequence[Expectation], by: Sequence[str]
) -> DataFrame:
    if not suite:
        raise ValueError("a suite needs at least one expectation")
    result_columns = {f"_met_{index}": check.met() for index, check in enumerate(suite)}
    count_exprs = []
    for index, column_name in enumerate(result_columns):
        count_exprs.append(expr(f"count({column_name}) AS _evaluated_{index}"))
        count_exprs.append(expr(f"count_if(NOT {column_name}) AS _unexpected_{index}"))
    return df.withColumns(result_columns).groupBy(*by).agg(*count_exprs)
