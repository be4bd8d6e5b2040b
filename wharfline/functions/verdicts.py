"""Label rows with the validation rule they fail."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def first_failed_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose failure condition is true, or `otherwise`."""
    failed_rule_names = (when(is_violated, name) for name, is_violated in rules.items())
    return coalesce(*failed_rule_names, lit(otherwise).cast("string"))
