"""Food name features and the train/holdout split shared by the models."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from larder.functions.text import words

# Number of feature hashing buckets. Bounds the model size regardless of the number of names.
NUM_FEATURES = 1 << 14

# Entries whose ID is a multiple of this value are held out for evaluation.
HOLDOUT_MODULUS = 5


def data_role(label_col: str, unlabelled_role: str) -> Column:
    """Assign rows to train or holdout by `fdc_id`, or to `unlabelled_role` if the label is null."""
    return (
        when(col(label_col).isNull(), unlabelled_role)
        .when(col("fdc_id") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("train")
    )


def tokenize_name(name_col: str) -> Column:
    """Return the lowercase word unigrams and bigrams of a name. A null name yields no tokens."""
    unigrams = words(lower(coalesce(name_col, lit(""))))
    bigrams = regexp_extract_all(
        array_join(unigrams, " "), lit(r"(?<!\S)(?=(\S+ \S+))"), 1
    )
    return concat(unigrams, bigrams)


def build_token_hasher() -> HashingTF:
    """Build the pipeline stage that hashes the `tokens` array into the sparse `features` vector."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
