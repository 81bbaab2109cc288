"""Named queries that apply each corpus operator, with production parameters, to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length, size

from larder.llm import settings
from larder.llm.corpus import in_fold, read_table, text_or_empty
from larder.llm.exact_dedup import mark_exact_duplicates
from larder.llm.language import identify_language, train_language_model
from larder.llm.neighbours import build_index, search_index
from larder.llm.packing import pack_documents
from larder.llm.sentence_pieces import encode_pieces
from larder.llm.sharding import assign_shards, shard_for_key
from larder.llm.simhash import group_near_duplicates
from larder.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from larder.llm.tokens import vocabulary_path
from larder.llm.toxicity import score_toxicity, train_toxicity_model
from larder.llm.url_filter import classify_pages
from larder.scratch import materialize, scratch_path


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to its text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(
        documents, vocabulary_path(settings.PIECE_MODEL), verify=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hex, and its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        documents, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or host reputation."""
    return classify_pages(read_table(spark, data_dir, "pages"), settings.URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(settings.PACKING_VOCABULARY),
        settings.SEQUENCE_LENGTH,
        settings.EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "hilbert_key",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    model = train_language_model(documents.filter(~held_out))
    predictions = identify_language(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC files and return a manifest built from those files."""
    path = scratch_path(spark, "orc")
    tokenizer_path = vocabulary_path(settings.TOKEN_FILE_VOCABULARY)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_path,
        settings.EOS_TOKEN_ID,
    )
    return build_token_manifest(read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, folds=3)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(
        col("vec_id") % settings.QUERY_SAMPLE_MODULUS == 0
    )
    return search_index(build_index(embeddings), query_vectors, settings.NUM_NEIGHBOURS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each document with the one to keep from its group of exact duplicates."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would map to with one more shard."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(materialize(metadata, "sizes"), settings.NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", settings.NUM_SHARDS + 1)
    )
