"""Pseudonymize personal data (PII) by replacing it with realistic surrogates.

All mentions of an entity get the same surrogate, within a text and across the corpus, which
preserves coreference. Distinct entities get distinct surrogates, and no surrogate matches a real
value in the corpus. Spark checks both constraints across all entities and retries on collision.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count_if,
    inline,
    row_number,
    sha2,
    struct,
    unhex,
)

from wharfline.llm.batches import map_texts, build_struct_array
from wharfline.llm.lookalikes import NAME_KINDS, generate_surrogate
from wharfline.llm.names import GENDER_BY_NAME
from wharfline.llm.personal_data import GROUPED_KINDS, find_mentions
from wharfline.operators.joins import lookup_join, prefilter
from wharfline.operators.partitioning import materialize_with_size
from wharfline.operators.shaping import filter_without_pushdown, union_all
from wharfline.storage import materialize_with_metrics, staged

MAX_ATTEMPTS = 64

_SPANS_TYPE = "array<struct<start:int,end:int,kind:string>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


def replace_personal_data(
    documents: DataFrame, key: bytes, spans_column: str | None = None
) -> DataFrame:
    """Replace the PII that `find_mentions` detects in each full ``text``, keeping rows and columns.

    All other characters are unchanged, as are null and empty texts. No id column is required:
    duplicate rows produce identical duplicate output. Empty input returns no rows. Texts are
    scanned twice to avoid materializing or shuffling those without PII.

    Args:
        key: the secret used to generate surrogates. Anyone who has it can verify guessed values.
        spans_column: a column to add or replace, listing the ``start``, ``end`` and ``kind`` of
            each surrogate in the output text, using zero-based character offsets.
    """
    scanned = documents.select(
        struct("*").alias("row"), find_mentions("text").alias("mentions")
    )
    empty_spans = array().cast(_SPANS_TYPE).alias("spans")
    without_pii = scanned.filter(F.size("mentions") == 0).select("row", empty_spans)
    digest = unhex(sha2("row.text", 256))
    with_pii = staged(
        filter_without_pushdown(scanned, F.size("mentions") > 0).withColumn(
            "digest", digest
        )
    )

    mentions = with_pii.select("digest", inline("mentions")).distinct()
    surrogates = assign_surrogates(with_pii.select(inline("mentions")), key)
    edit = struct("start", "end", "kind", "surrogate")
    edits = (
        lookup_join(mentions, surrogates, ["kind", "value"])
        .groupBy("digest")
        .agg(array_sort(collect_list(edit)).alias("edits"))
    )
    edited = map_texts(
        _apply_edits, f"text string, spans {_SPANS_TYPE}", "row.text", "edits"
    )
    pseudonymized = (
        lookup_join(with_pii.drop("mentions"), edits, ["digest"])
        .select("row", edited.alias("edited"))
        .select(
            col("row").withField("text", col("edited.text")).alias("row"),
            "edited.spans",
        )
    )
    result = without_pii.union(pseudonymized)
    columns = {name: result["row"][name] for name in documents.columns}
    if spans_column:
        columns[spans_column] = result["spans"]
    return result.select(*(column.alias(name) for name, column in columns.items()))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value`` pair.

    On collision, the first entity in sort order keeps the surrogate and the others retry. Given
    names in `GENDER_BY_NAME` are not identifying, so they may be used even if they are real values.
    """
    pending = staged(entities.select("kind", "value").distinct())
    real_values = pending.filter(~col("value").isin(*GENDER_BY_NAME)).selectExpr(
        "value AS surrogate"
    )
    is_first = (
        row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value")) == 1
    )
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        surrogate = map_texts(
            partial(_generate_surrogates, key, attempt), "string", "value", "kind"
        )
        candidates, size = materialize_with_size(
            pending.withColumn("surrogate", surrogate), staged
        )
        reserved = union_all([real_values, *assigned]).select("surrogate")
        # Reserved values have a null kind, so they sort first and block colliding candidates.
        combined = union_all(
            [candidates, prefilter(reserved, candidates, ["surrogate"], size)]
        )
        resolved = combined.withColumn("won", is_first).dropna(subset="kind")
        resolved, metrics = materialize_with_metrics(
            resolved, staged, lost=count_if(~col("won"))
        )
        assigned.append(resolved.filter("won").drop("won"))
        if not metrics["lost"]:
            return union_all(assigned)
        pending = resolved.filter("NOT won").select("kind", "value")
    raise RuntimeError(f"no free surrogate is left for kind {pending.first().kind}")


def _generate_surrogates(
    key: bytes, attempt: int, values: pa.Array, kinds: pa.Array
) -> pa.Array:
    entities = zip(kinds.to_pylist(), values.to_pylist())
    return pa.array(
        [generate_surrogate(key, kind, value, attempt) for kind, value in entities],
        pa.string(),
    )


def _apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
    new_texts, span_lists = [], []
    for text, edits in zip(texts.to_pylist(), edit_lists.to_pylist()):
        parts, spans, prev_end, shift = [], [], 0, 0
        for start, end, kind, surrogate in map(dict.values, edits):
            replacement = _match_original_format(text[start:end], kind, surrogate)
            parts += [text[prev_end:start], replacement]
            spans.append((start + shift, start + shift + len(replacement), kind))
            prev_end = end
            shift = shift + len(replacement) - (end - start)
        new_texts.append("".join(parts) + text[prev_end:])
        span_lists.append(spans)
    return build_struct_array(
        text=new_texts, spans=pa.array(span_lists, _SPANS_ARROW_TYPE)
    )


def _match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the separators and case of the original mention."""
    if kind in (*NAME_KINDS, "street"):
        return surrogate.title()
    if kind in GROUPED_KINDS:
        surrogate_chars = iter(surrogate)
        formatted = [
            next(surrogate_chars) if char.isalnum() else char for char in original
        ]
        surrogate = "".join([*formatted, *surrogate_chars])
    return surrogate.upper() if original.isupper() else surrogate
