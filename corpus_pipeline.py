"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the SparkSession, the previous stage's output and the corpus directory. All but
the last return a subset of `documents` rows, unmodified. Edge cases are handled by the operators.

    spark-submit corpus_pipeline.py CORPUS_DIR NEW_OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from larder.llm import settings
from larder.llm.corpus import read_table
from larder.llm.exact_dedup import drop_exact_duplicates
from larder.llm.language import drop_unidentified, train_language_model
from larder.llm.packing import pack_documents
from larder.llm.simhash import drop_near_duplicates
from larder.llm.tokens import vocabulary_path
from larder.llm.toxicity import drop_toxic, train_toxicity_model
from larder.scratch import materialize
from larder.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to a language in the `lang` column."""
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest `doc_id`. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest `doc_id` in each cluster."""
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into chunks and pack them into sequences in Hilbert order."""
    vocab_path = vocabulary_path(settings.PACKING_VOCABULARY)
    return pack_documents(
        docs, vocab_path, settings.SEQUENCE_LENGTH, settings.EOS_TOKEN_ID
    )


STAGES = [
    ("toxicity", toxicity),
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
