"""Language identification using averaged hashed-subword embeddings and a softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained by stochastic gradient descent (SGD) on a bounded sample. Held-out texts are then used to
calibrate the softmax temperature and the rejection threshold. Prediction is a single pass over
the texts, with no shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.llm.arrays import (
    lengths_to_offsets,
    hash_to_buckets,
    get_byte_buffer,
    offsets_to_row_indices,
    expand_spans,
    chunk_texts,
)
from larder.llm.corpus import valid_utf8_text
from larder.llm.sampling import sample_labelled_texts, build_training_order
from larder.llm.words import TokenizedTexts, split_words
from larder.llm.workers import share, arrow_udf_with_cleanup

log = logging.getLogger(__name__)

UNDETERMINED = "und"

BUCKET_BITS = 18

# Subword lengths in UTF-8 bytes. Each word is wrapped in boundary markers before extraction.
SUBWORD_LENGTHS = (2, 3, 4, 5)

# Calibration passage lengths in words. Whole documents are almost never misclassified, so they
# are not enough on their own to calibrate the model's confidence.
CALIBRATION_LENGTHS = (2, 4, 8, 16, 32)

# Never accept a prediction unless its language is more likely than all others combined.
MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Texts are split into passages of `passage_words` words, with one passage per SGD step. Training
    runs for enough epochs to reach `steps` steps, and for at least one epoch. One in every
    `calibration_share` texts per language is held out for calibration; the threshold is set to
    reject a fraction `rejected_share` of the held-out passages.
    """

    dimensions: int = 16
    learning_rate: float = 1.0
    passage_words: int = 24
    steps: int = 4_000
    calibration_share: int = 5
    rejected_share: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one embedding per hash bucket; `output` maps their mean to language logits."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float = 0.0

    def logits(self, words: TokenizedTexts) -> np.ndarray:
        """Return one row of logits per word sequence. Empty sequences get all zeros."""
        subwords, offsets = _hash_subwords(words.spellings)
        rows = offsets_to_row_indices(words.bounds)
        num_texts = len(words.bounds) - 1

        def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, vocab_values[words.places], num_texts)

        sums = [
            sum_per_text(np.add.reduceat(axis[subwords], offsets[:-1]))
            for axis in self.embeddings.T
        ]
        return (
            np.stack(sums) / np.maximum(sum_per_text(np.diff(offsets)), 1)
        ).T @ self.output

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred`, `score` and `accepted` for each text."""
        words = split_words(texts)
        probabilities = _softmax(self.logits(words))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.where(
            has_letters, np.array(self.languages)[probabilities.argmax(1)], UNDETERMINED
        )
        scores = np.where(labels != UNDETERMINED, probabilities.max(1), 0.0)
        columns = [
            pa.array(labels, pa.string()),
            scores,
            has_letters & (scores >= self.threshold),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "accepted"])


def train_language_model(
    documents: DataFrame,
    max_rows: int = 2_000,
    max_bytes: int = 3 * 1024 * 1024,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on the `text` and `lang` of documents with a non-null `lang` and `doc_id`.

    Training uses at most `max_rows` whole texts and `max_bytes` bytes, split evenly across
    languages; increase both if there are many languages. If the sample contains no words, the
    model labels every text as undetermined and accepts any text that contains a letter.
    """
    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_labelled_texts(documents, labels, max_rows, max_bytes)
    model = fit(sample["text"].combine_chunks(), sample["label"].to_pylist(), config)
    log.info(
        "Language model of %s accepts scores from %.3f",
        model.languages,
        model.threshold,
    )
    return model


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and an `accepted` flag.

    Prediction uses only `text`, without truncation. Texts that are null or have no letters are
    labelled `und`, score 0 and are rejected. Others are accepted if their score meets the model's
    threshold. Ties between languages are broken alphabetically. Duplicate rows are preserved, and
    empty input gives empty output.
    """
    predictions = documents.withColumn(
        "lang_pred", _predict_language(documents.sparkSession, model)
    )
    fields = ("lang_pred", "score", "accepted")
    return predictions.withColumns({field: col("lang_pred")[field] for field in fields})


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows accepted by `identify_language`, with columns unchanged."""
    return documents.filter(
        _predict_language(documents.sparkSession, model)["accepted"]
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    shared_model = share(spark, model)

    @arrow_udf_with_cleanup("lang_pred string, score double, accepted boolean")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shared_model.value.predict(chunk) for chunk in chunk_texts(texts)]
        )

    return predict_batch(valid_utf8_text())


def fit(
    texts: pa.Array, labels: list[str], config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit and calibrate a model on in-memory texts."""
    has_words = np.diff(split_words(texts).bounds) > 0
    if not has_words.any():
        return LanguageModel(
            (UNDETERMINED,), np.zeros((2**BUCKET_BITS, 1)), np.zeros((1, 1))
        )
    languages, classes = np.unique(np.array(labels)[has_words], return_inverse=True)
    texts = texts.filter(has_words)
    is_holdout = np.zeros(len(classes), bool)
    for class_id in range(len(languages)):
        stride = config.calibration_share
        is_holdout[np.flatnonzero(classes == class_id)[stride - 1 :: stride]] = True

    passages, text_indices = _split_passages(
        split_words(texts.filter(~is_holdout)), config.passage_words
    )
    embeddings, output = _fit_sgd(
        passages, classes[~is_holdout][text_indices], len(languages), config
    )

    # Only the output layer's column space affects the logits: at most one dimension per language.
    basis, output = np.linalg.qr(output)
    embeddings = np.asfortranarray(embeddings @ basis)
    model = LanguageModel(tuple(languages.tolist()), embeddings, output, MIN_THRESHOLD)
    if not is_holdout.any():
        return model
    holdout_words = split_words(texts.filter(is_holdout))
    return _calibrate_model(
        model, holdout_words, classes[is_holdout], config.rejected_share
    )


def _fit_sgd(
    passages: TokenizedTexts,
    classes: np.ndarray,
    num_languages: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output layer with SGD. Unseen subwords keep a zero embedding."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, config.dimensions), np.float32)
    output = rng.standard_normal((config.dimensions, num_languages), np.float32)
    subwords, offsets = _hash_subwords(passages.spellings)
    sizes = np.diff(offsets)

    subwords_per_passage = np.add.reduceat(sizes[passages.places], passages.bounds[:-1])
    order = build_training_order(subwords_per_passage, config.steps)
    for step, passage in enumerate(order):
        word_ids = passages.places[
            passages.bounds[passage] : passages.bounds[passage + 1]
        ]
        buckets, counts = np.unique(
            subwords[expand_spans(offsets[word_ids], sizes[word_ids])],
            return_counts=True,
        )
        weights = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[buckets]
        mean_embedding = weights @ vectors
        error = _softmax(mean_embedding @ output)
        error[classes[passage]] -= 1
        error *= config.learning_rate * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(weights, output @ error)
        output -= np.outer(mean_embedding, error)
    return embeddings, output


def _calibrate_model(
    model: LanguageModel,
    words: TokenizedTexts,
    classes: np.ndarray,
    rejection_rate: float,
) -> LanguageModel:
    """Return `model` with its temperature and threshold calibrated on held-out passages.

    Some passages are in a different language from their document. This label noise rate is fitted
    jointly with the temperature, so that it does not make the model underconfident on every text.
    """
    splits = [_split_passages(words, length) for length in CALIBRATION_LENGTHS]
    logits = np.concatenate([model.logits(passages) for passages, _ in splits])
    targets = np.concatenate([classes[text_indices] for _, text_indices in splits])
    noise_rates = np.geomspace(1e-3, 0.3, 8)[:, None]

    def log_likelihood(logit_scale: float) -> float:
        target_probs = _softmax(logits * logit_scale)[np.arange(len(targets)), targets]
        return (
            np.log(
                (1 - noise_rates) * target_probs + noise_rates / len(model.languages)
            )
            .mean(axis=1)
            .max()
        )

    # Break ties (to three decimal places) in favour of the highest, least confident temperature.
    logit_scale = max(
        np.geomspace(1 / 8, 8, 13), key=lambda scale: round(log_likelihood(scale), 3)
    )
    score_cutoff = np.quantile(
        _softmax(logits * logit_scale).max(axis=1), rejection_rate
    )
    threshold = max(float(score_cutoff), MIN_THRESHOLD)
    return replace(model, output=model.output * logit_scale, threshold=threshold)


def _split_passages(
    words: TokenizedTexts, max_words: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return passages of at most `max_words` words and the source text index of each."""
    text_indices = offsets_to_row_indices(words.bounds)
    starts = np.flatnonzero(
        (np.arange(len(text_indices)) - words.bounds[text_indices]) % max_words == 0
    )
    return (
        words._replace(bounds=np.append(starts, len(text_indices))),
        text_indices[starts],
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened subword hash buckets and the offsets for each vocabulary word."""
    prefix, suffix, separator = (
        pa.scalar(marker, vocabulary.type) for marker in ("<", ">", "")
    )
    buffer, offsets = get_byte_buffer(
        pc.binary_join_element_wise(prefix, vocabulary, suffix, separator)
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(buffer))

    padded = np.append(buffer, np.zeros(8, np.uint8))
    byte_windows = np.ndarray(len(buffer), "<u8", padded, strides=(1,))
    lengths = np.array(SUBWORD_LENGTHS)
    in_bounds = remaining_bytes[:, None] >= lengths
    subwords = (byte_windows[:, None] & (256**lengths - 1).astype(np.uint64))[in_bounds]
    counts = np.maximum(np.diff(offsets)[:, None] - lengths + 1, 0).sum(axis=1)
    return hash_to_buckets(subwords, BUCKET_BITS), lengths_to_offsets(counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
