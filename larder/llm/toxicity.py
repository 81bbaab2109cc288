"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
L1 regularisation keeps the model sparse, and only the non-zero weights are broadcast. Scoring is a
single pass over the texts, with no shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.llm.arrays import (
    hash_to_buckets,
    offsets_to_row_indices,
    chunk_by_size,
    splitmix64,
    chunk_texts,
)
from larder.llm.corpus import valid_utf8_text
from larder.llm.sampling import sample_labelled_texts, build_training_order
from larder.llm.words import split_words, hash_words
from larder.llm.workers import share, arrow_udf_with_cleanup

log = logging.getLogger(__name__)

# Texts scoring at or above this value are classified as toxic.
THRESHOLD = 0.7

FEATURE_BITS = 24

# Distances between the two words of a pair: 1 for bigrams, 2 and 3 for skip-grams.
PAIR_DISTANCES = (1, 2, 3)

# Prefix lengths used as stems, so the model generalises to forms of an insult unseen in training.
# Stems vary in length, so each length produces features and training selects the useful ones.
STEM_LETTERS = (4, 6)

# Distinguishes heavy use of a stem from a single mention: each additional word form with that stem
# in a text adds a separate feature. The last feature means this many forms or more.
STEM_FORMS = 4

# Chunk size during training, in bytes of text or number of features.
_TRAINING_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`, and a
    weight stays at zero until its accumulated gradient exceeds `l1`. Training runs as many epochs
    as needed to make `steps` updates, and at least one. Each update drops a `dropout` fraction of
    the text's features, so that an insult's weight does not rely on co-occurring ones.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    steps: int = 20_000
    dropout: float = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: the hashed features with non-zero weights, those weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, features = _extract_features(texts, wanted=self._is_weighted)
        weights = self.weights[np.searchsorted(self.features, features)]
        return _sigmoid(self.bias + np.bincount(rows, weights, len(texts)))

    @cached_property
    def _is_weighted(self) -> np.ndarray:
        return _build_membership_test(self.features)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 * 1024 * 1024,
    config: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on the `documents` whose `doc_id` has a `toxic` value of 1 or 0 in `labels`.

    The training sample holds at most `max_rows` whole texts and `max_bytes` bytes, and is
    class-balanced where there is enough data; scores are probabilities under that distribution.
    Null and other labels are ignored, and texts are deduplicated. If either class is empty, every
    score is 0.5.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = sample_labelled_texts(
        documents, doc_labels.filter("label in (0, 1)"), max_rows, max_bytes
    )
    model = fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), config)
    log.info(
        "Toxicity model: %d weights from %d texts", len(model.weights), len(sample)
    )
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    Only `text` is read, without truncation. Features are binary and not normalised by length, so a
    long text does not dilute a few insults. Null, empty and wordless texts are scored by the bias
    alone. Duplicate rows are kept and get the same score; empty input gives empty output.
    """
    scored = documents.withColumn(
        "score", _predict_toxicity(documents.sparkSession, model)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, with the schema unchanged."""
    return documents.filter(
        _predict_toxicity(documents.sparkSession, model) < threshold
    )


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    # Broadcast a copy to exclude the large cached lookup table, which each worker rebuilds.
    broadcast_model = share(spark, replace(model))

    @arrow_udf_with_cleanup("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [broadcast_model.value.scores(chunk) for chunk in chunk_texts(texts)]
            )
        )

    return toxicity(valid_utf8_text())


def fit(
    texts: pa.Array, labels: np.ndarray, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Fit a model to in-memory texts, one example at a time, in a deterministic shuffled order."""
    if len(set(labels)) < 2:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias=0.0)
    features, scales = _compute_feature_scales(texts, labels)

    # Coordinate 0 is the bias, which is active in every example and has no L1 penalty.
    examples = []
    feature_mask = _build_membership_test(features)
    for chunk in chunk_texts(texts, _TRAINING_SLICE_BYTES):
        rows, chunk_features = _extract_features(chunk, wanted=feature_mask)
        starts = np.searchsorted(rows, np.arange(1, len(chunk)))
        examples += np.split(np.searchsorted(features, chunk_features) + 1, starts)
    scales = np.append(1.0, scales)
    l1 = np.append(0.0, np.full(len(features), config.l1))
    z = np.zeros(len(scales))
    grad_sq_sum = np.zeros(len(scales))

    def compute_weights(active: np.ndarray | slice) -> np.ndarray:
        denominator = (
            config.beta + np.sqrt(grad_sq_sum[active])
        ) / config.alpha + config.l2
        soft_thresholded = np.maximum(np.abs(z[active]) - l1[active], 0)
        return -np.sign(z[active]) * soft_thresholded / denominator

    rng = np.random.default_rng(1)
    for index in build_training_order(np.array(list(map(len, examples))), config.steps):
        retained = examples[index][rng.random(len(examples[index])) >= config.dropout]
        active = np.append(0, retained)
        weights = compute_weights(active)
        values = scales[active]
        old_sq_sum = grad_sq_sum[active]
        gradient = (_sigmoid(weights @ values) - labels[index]) * values
        grad_sq_sum[active] = new_sq_sum = old_sq_sum + gradient**2
        z[active] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / config.alpha * weights
        )

    bias, weights = np.split(compute_weights(slice(None)) * scales, [1])
    return ToxicityModel(features[weights != 0], weights[weights != 0], float(bias[0]))


def _compute_feature_scales(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative features and the value each takes when present.

    The value is the feature's absolute log-count ratio (Wang and Manning, 2012) minus its standard
    error. This stops the thousands of neutral words in a long text from adding noise to its score.
    """
    counts = np.zeros((2, 2**FEATURE_BITS), np.min_scalar_type(len(texts)))
    for chunk in chunk_by_size(
        pc.binary_length(texts).to_numpy(), _TRAINING_SLICE_BYTES
    ):
        rows, chunk_features = _extract_features(texts[chunk])
        flat_indices = (
            labels[chunk][rows].astype(np.int64) << FEATURE_BITS | chunk_features
        )
        np.add.at(counts.ravel(), flat_indices, counts.dtype.type(1))

    class_sizes = np.bincount(labels)[:, None] + 1
    selected = []
    scales = []
    for start in range(0, 2**FEATURE_BITS, _TRAINING_SLICE_BYTES):
        features = start + np.flatnonzero(
            counts[:, start : start + _TRAINING_SLICE_BYTES].sum(0) > 1
        )
        smoothed = counts[:, features] + class_sizes / class_sizes.sum()
        log_rates = np.log(smoothed / class_sizes)
        scale = np.abs(log_rates[1] - log_rates[0]) - np.sqrt(
            (1 / smoothed).sum(axis=0)
        )
        selected.append(features[scale > 0])
        scales.append(scale[scale > 0])
    return np.concatenate(selected), np.concatenate(scales)


def _build_membership_test(features: np.ndarray) -> np.ndarray:
    is_member = np.zeros(2**FEATURE_BITS, bool)
    is_member[features] = True
    return is_member


def _extract_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature) pairs as two arrays, in ascending order.

    The lower half of the feature space is reserved for unigram features, so that none of the many
    word pairs in a clean text can have a hash collision with an insult.
    """
    words = split_words(texts)
    hashes = hash_words(words.spellings)
    rows = offsets_to_row_indices(words.bounds)
    bucket_bits = FEATURE_BITS - 1

    def pack_keys(rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        mask = slice(None) if wanted is None else wanted[features]
        return rows[mask] << FEATURE_BITS | features[mask]

    # Deduplicate dictionary entries that differed only in case.
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    word_rows, word_ids = _split_bits(
        _sorted_unique(rows << 32 | first_indices[inverse][words.places]), 32
    )
    keys = [pack_keys(word_rows, hash_to_buckets(hashes, bucket_bits)[word_ids])]
    for stem_length in STEM_LETTERS:
        stem_hashes = hash_words(
            pc.utf8_slice_codeunits(words.spellings, 0, stem_length)
        )
        stem_keys = np.sort(
            word_rows << 32 | hash_to_buckets(stem_hashes, 32)[word_ids]
        )
        for form in range(STEM_FORMS):
            stem_rows, stem_ids = _split_bits(stem_keys, 32)
            keys.append(
                pack_keys(
                    stem_rows,
                    hash_to_buckets(
                        splitmix64(stem_ids * STEM_FORMS + form), bucket_bits
                    ),
                )
            )
            stem_keys = stem_keys[1:][stem_keys[1:] == stem_keys[:-1]]

    token_hashes = hashes[words.places]
    for distance in PAIR_DISTANCES:
        left_hashes = splitmix64(hashes + distance)[words.places[:-distance]]
        pairs = (
            hash_to_buckets(left_hashes ^ token_hashes[distance:], bucket_bits)
            + 2**bucket_bits
        )
        same_row = rows[distance:] == rows[:-distance]
        keys.append(pack_keys(rows[distance:][same_row], pairs[same_row]))
    return _split_bits(_sorted_unique(np.concatenate(keys)), FEATURE_BITS)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _split_bits(values: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return values >> low_bits, values & (2**low_bits - 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))
