"""Queries that run each operator with production settings on a full table in a data directory."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32

from wharfline.llm.embedding_dedup import cluster_embeddings
from wharfline.llm.jaccard_join import cluster_by_jaccard
from wharfline.llm.language_id import identify_languages, train_dictionaries
from wharfline.llm.licenses import LicenseClassifier, scan_licenses
from wharfline.llm.packing import pack_documents
from wharfline.llm.piece_model import PieceModel
from wharfline.llm.piece_transducer import decode_pieces, encode_pieces
from wharfline.llm.quality import evaluate_quality
from wharfline.llm.surrogates import replace_personal_data
from wharfline.llm.token_files import read_token_files, write_token_files
from wharfline.llm.tokenizing import DocumentEncoder, ids_crc32
from wharfline.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_seed_urls,
    train_url_model,
)
from wharfline.operators.partitioning import repartition_if_needed
from wharfline.sources.tables import read_with_file_schema
from wharfline.storage import get_state_folder

EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Spark redacts config values from logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.wharfline.surrogates.secret"
_DEMO_KEY = "a public key, for trials only"

log = logging.getLogger(__name__)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that it round-trips."""
    model = PieceModel.read(_vocabulary("piece_bpe_32k.model", tokenizer_dir))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", "text", encode_pieces("text", model).alias("ids")
    )
    round_trip = decode_pieces("ids", model).eqNullSafe(col("text")).alias("round_trip")
    return encoded.select(
        "doc_id", "ids", array_size("ids").alias("n_tokens"), round_trip
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to indexed token files, then read back a summary of each document."""
    encoder = DocumentEncoder(
        _vocabulary("word_bpe_49k.json", tokenizer_dir), EOS_TOKEN_ID
    )
    corpus_dir = get_state_folder(spark, "token_file_contents", output_dir)
    write_token_files(
        read_with_file_schema(spark, data_dir, "documents"), corpus_dir, encoder
    )
    return read_token_files(spark, corpus_dir).select(
        "doc_id",
        "start",
        array_size("ids").cast("long").alias("n_tokens"),
        ids_crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    chunks = pack_training_sequences(read_documents(spark, data_dir), tokenizer_dir)
    return chunks.withColumn("ids", ids_crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles built from the full corpus."""
    return evaluate_quality(read_documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95 and keep the first of each cluster."""
    return cluster_embeddings(
        repartition_if_needed(
            read_with_file_schema(spark, data_dir, "embeddings"), "vec_id"
        )
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on all but a 25% ``held_out`` split."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_dictionaries(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in every document and report the surrogate ``spans``."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    replaced = replace_personal_data(
        documents, get_surrogate_key(spark), spans_column="spans"
    )
    return replaced.withColumn("n_replaced", array_size("spans"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have Jaccard similarity >= 0.8."""
    return cluster_by_jaccard(read_documents(spark, data_dir))


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on seed URLs."""
    model = train_url_model(create_seed_urls(spark))
    return classify_urls(
        read_with_file_schema(spark, data_dir, "pages"), model, URL_RULES
    )


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence families from the notices in each document."""
    return scan_licenses(read_documents(spark, data_dir), LicenseClassifier())


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if it has too few partitions for the available cores."""
    return repartition_if_needed(
        read_with_file_schema(spark, data_dir, "documents"), "doc_id"
    )


def pack_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `pack_documents` with the byte-level vocabulary and sequence length `SEQUENCE_TOKENS`."""
    encoder = DocumentEncoder(
        _vocabulary("byte_bpe_50k.json", tokenizer_dir), EOS_TOKEN_ID
    )
    return pack_documents(documents, encoder, SEQUENCE_TOKENS)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate secret. If unset, warn and use the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can recompute the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (key or _DEMO_KEY).encode()


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(
            f"give tokenizer_dir or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(base_dir, name)
