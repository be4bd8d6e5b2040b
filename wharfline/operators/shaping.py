"""Row and column reshaping that needs no shuffle."""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, to_json, when
from pyspark.sql.types import ArrayType, MapType, StructType

from wharfline.functions import quoted


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, so parsed columns are not re-evaluated.

    Spark pushes ``where`` below a projection by inlining the projected expressions, so a filter
    that references a parsed column five times parses it five more times. A generator that yields
    zero or one row is not pushed down. Use plain ``where`` on stored columns, so that the
    predicate reaches the scan.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like `union_all`, prepending a `label_col` column that names each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def plain_name(header: str) -> str:
    """Lowercase a header, remove parentheses and brackets, and replace spaces with underscores."""
    return re.sub(r"[()\[\]]", "", header).lower().replace(" ", "_")


def normalize_column_names(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename every column using `plain_name`, unless `overrides` specifies its new name."""
    return df.toDF(
        *((overrides or {}).get(name) or plain_name(name) for name in df.columns)
    )


def make_unique_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Make column names unique, ignoring case, by numbering empty, duplicate or reserved ones."""
    used = {name.lower() for name in reserved}
    result = []
    for position, name in enumerate(names, start=1):
        name = name or f"column_{position}"
        while name.lower() in used:
            name = f"{name}_{position}"
        used.add(name.lower())
        result.append(name)
    return result


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten structs into dot-separated columns, serializing arrays and maps as JSON for CSV."""

    def iter_leaf_columns(
        struct: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in struct:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, path)
                continue
            value = col(".".join(map(quoted, path)))
            is_collection = isinstance(field.dataType, (ArrayType, MapType))
            yield (to_json(value) if is_collection else value).alias(".".join(path))

    return df.select(*iter_leaf_columns(df.schema, ()))
