"""Corpus table schemas and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, struct

from larder.sources.inputs import input_path, scan_repartitioned

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table `name` from `data_dir`, widening numeric types to match its schema."""
    return scan_repartitioned(spark, input_path(data_dir, name), SCHEMAS[name])


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid bytes replaced by U+FFFD, for code needing valid UTF-8."""
    return make_valid_utf8(text_or_empty())


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and valid UTF-8 `text` to pass to Python workers."""
    return documents.select(
        col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, is `fold`. False if null."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")
