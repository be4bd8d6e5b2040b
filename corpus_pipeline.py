"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
See each stage's underlying operator for its handling of nulls, duplicate rows and other edge cases.
All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from wharfline.llm.jaccard_join import drop_near_duplicates
from wharfline.llm.language_id import filter_identified_languages, train_dictionaries
from wharfline.llm.quality import filter_by_quality
from wharfline.llm.queries import get_surrogate_key, pack_training_sequences
from wharfline.llm.surrogates import replace_personal_data
from wharfline.llm.tokenizing import ids_crc32
from wharfline.operators.partitioning import repartition_if_needed
from wharfline.session import build_session
from wharfline.sources.tables import read_with_file_schema
from wharfline.storage import staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or inconsistent with their language."""
    return filter_by_quality(docs)


def drop_unclear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous, including those that contain no letters.

    Dictionaries are trained on the ``lang`` labels. If no row is labeled, all rows are kept.
    """
    dictionaries = train_dictionaries(docs)
    return filter_identified_languages(docs, dictionaries) if dictionaries else docs


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group with the smallest ``doc_id``."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates and recompute ``n_chars``. No rows are dropped."""
    masked_df = replace_personal_data(docs, get_surrogate_key(spark))
    return masked_df.withColumn("n_chars", char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, checksum and sequence position."""
    return pack_training_sequences(docs).withColumn("ids_crc32", ids_crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unclear_languages),
    ("near_duplicates", drop_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the ``documents`` table in ``sf_dir``.

    Intermediate results are staged as Parquet in the shared directory and read back.
    """
    docs = read_with_file_schema(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(
            spark,
            repartition_if_needed(staged(docs) if index else docs, "doc_id"),
            sf_dir,
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="a new folder for the packed pieces, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
