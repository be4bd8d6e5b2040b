"""Dialect detection for delimited files stored as lines (`FILE_KEY`, ``line_no``, ``line_text``).

The separator, quote, header, and number and date formats are inferred per file from all of its
lines, not from a sample. Each step is an aggregation, so a large file is processed in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    ltrim,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from wharfline.functions.delimited import BYTE_ORDER_MARK, count_fields, split_fields
from wharfline.functions.formats import (
    infer_format,
    format_bitmask,
    normalise_value_sql,
    infer_decimal_separator,
)
from wharfline.functions.text import is_blank, strip
from wharfline.operators.joins import lookup_join
from wharfline.operators.ranking import first_per_group
from wharfline.sources.csv_lines import FILE_KEY, repartition_lines

# Candidate separators and their weights: commas also occur inside values, the others rarely do.
SEPARATORS = {",": 1.0, ";": 1.7, "\t": 1.7, "|": 1.7}
QUOTES = "\"'"


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and strip byte order marks. Run this before the other steps."""
    non_blank_lines = repartition_lines(lines.filter(~is_blank("line_text")))
    return non_blank_lines.withColumn(
        "line_text", ltrim("line_text", lit(BYTE_ORDER_MARK))
    )


def detect_dialects(lines: DataFrame, skip_preamble: bool = False) -> DataFrame:
    """Detect each file's ``separator``, ``quote`` and field count (``width``).

    Candidates are scored by how many lines they split into the same number of fields as the first
    line. That line may be a header, so its hash is returned in ``top_hash``.

    Args:
        skip_preamble: use the most common field count, and the first line that has it.
    """
    separators = "".join(SEPARATORS)
    # Masking everything but separators and quotes reduces a large file to a few distinct patterns.
    line_pattern = regexp_replace("line_text", f"[^{separators}{QUOTES}]++", "x")
    pattern_counts = lines.groupBy(*FILE_KEY, line_pattern.alias("outline")).agg(
        count("*").alias("lines"),
        F.min("line_no").alias("top_no"),
        min_by(_line_hash(), "line_no").alias("top_hash"),
    )
    candidates = [
        struct(
            lit(separator).alias("separator"),
            lit(quote).alias("quote"),
            lit(weight).alias("weight"),
            count_fields("outline", separator, quote).alias("width"),
        )
        for separator, weight in SEPARATORS.items()
        for quote in QUOTES
    ]
    quoted_field_regex = rf"(?:\A|[{separators}])([{QUOTES}]).*?\1(?:[{separators}]|\z)"
    uses_quote = col("quoted_with") == col("quote")
    # Ignoring double quotes would split quoted fields, inflating the field count and the score.
    respects_quotes = uses_quote | (col("quoted_with") != '"')
    candidate_stats = (
        pattern_counts.withColumn(
            "quoted_with", regexp_extract("outline", quoted_field_regex, 1)
        )
        .select("*", inline(array(*candidates)))
        .filter(respects_quotes & ((col("width") > 1) | (col("separator") == ",")))
        .groupBy(*FILE_KEY, "separator", "quote", "weight", "width")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(when(uses_quote, col("lines"))).alias("quoted"),
            F.min("top_no").alias("top_no"),
            min_by("top_hash", "top_no").alias("top_hash"),
        )
    )
    # A consistent field count is stronger evidence the higher it is; a single field is the weakest.
    score = col("lines") * greatest(log2("width") * col("weight"), lit(0.5))
    order_by = [desc("score"), desc("quoted"), "weight", "separator", "quote", "top_no"]
    if not skip_preamble:
        order_by.insert(0, "top_no")
    best_dialects = first_per_group(
        candidate_stats.withColumn("score", score), FILE_KEY, order_by
    )
    return best_dialects.select(*FILE_KEY, "separator", "quote", "width", "top_hash")


def split_lines(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """Split each line into ``fields``, or put its text in ``rejected`` if its field count is wrong.

    ``on_top`` flags the first line and its duplicates.
    """
    # Use one constant regex per dialect; a pattern that varied by row would be recompiled repeatedly.
    split_exprs = (
        when(
            (col("separator") == separator) & (col("quote") == quote),
            split_fields("line_text", separator, quote),
        )
        for separator in SEPARATORS
        for quote in QUOTES
    )
    parsed_lines = lookup_join(lines, dialects, FILE_KEY, "inner").withColumn(
        "fields", coalesce(*split_exprs)
    )
    return parsed_lines.withColumn(
        "on_top", _line_hash() == col("top_hash")
    ).selectExpr(
        *FILE_KEY,
        "line_no",
        "on_top",
        "if(size(fields) = width, fields, NULL) AS fields",
        "if(size(fields) = width, NULL, line_text) AS rejected",
    )


def detect_columns(parsed_lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """Infer column names, types and formats from the output of `split_lines`.

    Returns one row per file and column, including the file's dialect.

    The first line is a header if it has text in at least half of the non-text columns. Failing
    that, it is assumed to be one if it is all text or labels its columns with consecutive integers,
    such as years. ``header_in_doubt`` flags those guesses, as well as a first line that contains
    only text and integers but is treated as data.
    """
    first_row_mask = col("top")
    body_mask = col("below")
    header_text = col("title")
    file_window = Window.partitionBy(*FILE_KEY)
    text_header_ratio = avg(
        when(body_mask != 0, (first_row_mask == 0).cast("int"))
    ).over(file_window)
    is_all_text = bool_and(coalesce(first_row_mask == 0, body_mask.isNull())).over(
        file_window
    )
    header_int = when(first_row_mask != 0, header_text.try_cast("int").cast("bigint"))
    offset = header_int - col("pos")
    is_all_text_or_int = bool_and(
        coalesce(first_row_mask == 0, lit(True)) | header_int.isNotNull()
    ).over(file_window)
    is_consecutive = (count(offset).over(file_window) > 1) & (
        F.min(offset).over(file_window) == F.max(offset).over(file_window)
    )
    has_text = bool_or(first_row_mask.eqNullSafe(0)).over(file_window)
    is_clear_header = coalesce(text_header_ratio >= 0.5, lit(False))
    has_header = col("has_header")
    first_row_data_mask = when(~has_header, first_row_mask)
    columns = (
        _profile_column_formats(parsed_lines)
        .join(dialects.hint("merge"), FILE_KEY)
        .withColumn(
            "has_header",
            is_clear_header
            | is_all_text
            | (is_all_text_or_int & has_text & is_consecutive),
        )
        .withColumn("header_in_doubt", ~is_clear_header & is_all_text_or_int)
        .withColumn(
            "fits",
            coalesce(
                first_row_data_mask.bitwiseAND(body_mask),
                first_row_data_mask,
                body_mask,
            ),
        )
    )
    group_keys = [*FILE_KEY, "separator", "quote", "has_header", "header_in_doubt"]
    # Each group has one row per column, so the collected list is bounded by the field count.
    file_profiles = columns.groupBy(*group_keys).agg(
        infer_decimal_separator(col("fits"), col("some"), col("separator")).alias(
            "decimals"
        ),
        expr(
            "collect_list(if(pos IS NULL, NULL, struct(pos, title, fits))) AS columns"
        ),
        expr("max(if(pos = 0, if(has_header, lines_below, lines), 0)) AS rows_loaded"),
        expr("max(if(pos IS NULL, lines, 0)) AS rows_rejected"),
    )
    inferred_columns = file_profiles.select("*", inline("columns")).withColumn(
        "chosen", infer_format(col("fits"), col("decimals"))
    )
    return inferred_columns.select(
        *group_keys,
        col("decimals.mark").alias("decimal_mark"),
        (col("pos") + 1).alias("position"),
        when(has_header, strip(header_text)).otherwise("").alias("column_name"),
        replace(col("chosen.data_type"), lit("_ntz")).alias("column_type"),
        "chosen.format",
        "chosen.doubt",
        "rows_loaded",
        "rows_rejected",
    )


def normalize_records(parsed_lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Normalize each record's fields into castable ``values``, dropping headers and rejected lines."""
    sorted_formats = array_sort(collect_list(struct("position", "format")))
    formats = columns.groupBy(*FILE_KEY, "has_header").agg(
        sorted_formats["format"].alias("formats")
    )
    records = lookup_join(
        parsed_lines.filter(isnotnull("fields")), formats, FILE_KEY, "inner"
    )
    values_expr = f"zip_with(fields, formats, (text, form) -> {normalise_value_sql('text', 'form')}) AS values"
    return records.filter("NOT (has_header AND on_top)").selectExpr(
        *FILE_KEY, "line_no", values_expr
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the original text of lines with the wrong field count."""
    return parsed_lines.dropna(subset="rejected").selectExpr(
        *FILE_KEY, "line_no", "rejected AS line_text"
    )


def _line_hash() -> Column:
    """Hash the line text, ignoring quote characters."""
    return xxhash64(translate("line_text", QUOTES, ""))


def _profile_column_formats(parsed_lines: DataFrame) -> DataFrame:
    """Compute format bitmasks for each file and column.

    The masks hold the formats that match the first line's value (``top``), all remaining values
    (``below``) and at least one value (``some``). Rejected lines are counted in a separate row with
    a null ``pos``.
    """
    cells = parsed_lines.select(
        *FILE_KEY, "on_top", posexplode_outer("fields").alias("pos", "field")
    )
    return (
        cells.withColumn("text", trim("field"))
        .withColumn("bits", when(col("text") != "", format_bitmask("text")))
        .groupBy(*FILE_KEY, "pos", when(col("on_top"), col("field")).alias("title"))
        .agg(
            *map(
                expr, ["bit_and(bits) AS bits", "bit_or(bits) AS some", "count(*) AS n"]
            )
        )
        .repartition(*FILE_KEY)
        .groupBy(*FILE_KEY, "pos")
        .agg(
            expr("max(title) AS title"),
            expr("max(if(title IS NULL, NULL, bits)) AS top"),
            expr("max(if(title IS NULL, bits, NULL)) AS below"),
            expr("bit_or(some) AS some"),
            expr("sum(n) AS lines"),
            expr("sum(if(title IS NULL, n, 0)) AS lines_below"),
        )
    )
