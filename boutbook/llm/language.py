"""Identify languages with a linear softmax classifier over mean hashed subword embeddings.

The model follows Joulin et al. (2017). Subwords are character n-grams (n = 1 to 5) of a lowercased
word, including its boundaries. Any character other than a letter or a mark ends a word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    substr,
    xxhash64,
)

from boutbook.llm.batches import (
    lengths_to_bounds,
    apply_text_kernel,
    sum_segments,
    split_words,
)
from boutbook.llm.calibration import find_precision_threshold
from boutbook.llm.rows import sample_training_rows, with_struct_fields
from boutbook.schemas import BOOLEAN, DOUBLE, TEXT, record

UNDETERMINED = "und"
HASH_BUCKET_BITS = 18
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 5
# Train on each sampled text in full, plus one passage of each of these character lengths, so that
# scores are also well calibrated for short texts.
PASSAGE_CHARS = (16, 32, 64, 128, 256, 512)
TEXTS_PER_STEP = 200
PREDICTION_SCHEMA = record(lang_pred=TEXT, score=DOUBLE, rejected=BOOLEAN)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with embeddings, output weights, calibration and rejection thresholds.

    A mean over many subwords is more reliable than one over a few, so logits are scaled by
    ``sharpness * n_subwords**growth``. ``seen`` marks the hash buckets observed in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0
    min_seen: float = 0.0

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Predict each text's language and return the columns of ``PREDICTION_SCHEMA``."""
        logits, n_subwords, coverage = self.evidence(texts)
        probs = np.exp(self.log_chances(logits, n_subwords))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable &= self.seen.any()
        scores = np.where(is_scorable, probs.max(axis=1), 0.0)
        predictions = np.where(
            is_scorable, np.array(self.languages, object)[probs.argmax(1)], UNDETERMINED
        )
        return [
            predictions,
            scores,
            ~is_scorable | (scores < self.min_score) | (coverage < self.min_seen),
        ]

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and fraction of subwords seen in training."""
        words = split_words(texts)
        buckets, bounds = _hash_subwords(words.vocabulary)

        def sum_per_text(bucket_values: np.ndarray) -> np.ndarray:
            position_sums = sum(bucket_values.take(row) for row in buckets)
            return words.totals(sum_segments(position_sums, bounds))

        # Pooling and projection are both linear, so pool whichever table has fewer dimensions.
        project_first = len(self.languages) < EMBEDDING_DIM
        table = (
            self.weights.T @ self.embeddings.T
            if project_first
            else self.embeddings.T.copy()
        )
        n_subwords = np.maximum(
            words.totals(sum_segments((buckets > 0).sum(axis=0), bounds)), 1
        )
        means = np.stack(
            [sum_per_text(column) / n_subwords for column in table], axis=1
        )
        coverage = sum_per_text(self.seen.astype(np.float32)) / n_subwords
        return means if project_first else means @ self.weights, n_subwords, coverage

    def log_chances(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return calibrated log-probabilities."""
        scaled = logits * (self.sharpness * n_subwords**self.growth)[:, None]
        return scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)


def _hash_subwords(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by subword length and position (0 if none), and each string's bounds."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(strings), r"[^\pL\pM]+", " ")
    joined = (
        f" {'  '.join(normalized.to_numpy(zero_copy_only=False))} "
        if len(strings)
        else ""
    )
    code_points = np.frombuffer(
        (joined + " " * MAX_SUBWORD_LENGTH).encode("utf-32-le"), np.uint32
    )
    size = len(joined)
    is_letter = code_points != ord(" ")
    buckets = np.zeros((MAX_SUBWORD_LENGTH, size), np.intp)
    hashes = np.zeros(size, np.uint32)
    is_valid = is_letter[:size]
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + size]
        ) * np.uint32(0x9E3779B1)
        buckets[offset] = (hashes >> (32 - HASH_BUCKET_BITS)).clip(min=1) * is_valid
        # A subword may start or end with a word boundary, but cannot cross one.
        in_word = is_letter[max(offset, 1) :][:size]
        is_valid = is_valid & in_word if offset else is_valid | in_word
    return buckets, lengths_to_bounds(pc.utf8_length(normalized).to_numpy() + 2)


def train_language_model(
    labelled: DataFrame,
    sample_rows: int = 3_000,
    precision: float = 0.98,
    epochs: int = 4,
) -> LanguageModel:
    """Train a model on the full texts of at most ``sample_rows`` rows, balanced by ``lang``.

    Rows with no language or no letters are skipped. If none remain, the model predicts every text
    as undetermined. A fifth of the documents are held out to calibrate the scores and to choose the
    threshold that achieves the target ``precision`` on their passages.
    """
    sample = sample_training_rows(
        labelled.select("doc_id", "text", "lang"), sample_rows, col("lang")
    )
    n_starts = greatest(length("text") - col("chars") + 1, lit(1))
    passage = substr("text", pmod(F.hash("doc_id", "chars"), n_starts) + 1, "chars")
    lengths = array_append(lit(list(PASSAGE_CHARS)), length("text"))
    normalized = sample.withColumn(
        "text", regexp_replace("text", r"[^\p{L}\p{M}]+", " ")
    )
    passages = normalized.withColumn("chars", explode(lengths)).select(
        xxhash64("doc_id").alias("draw"),
        col("lang").cast("string"),
        passage.alias("text"),
    )
    rows = sorted(passages.filter(col("text").rlike(r"\p{L}")).collect())
    languages = sorted({row.lang for row in rows}) or [UNDETERMINED]
    texts = pa.array([row.text for row in rows], pa.string())
    labels = np.array([languages.index(row.lang) for row in rows], int)
    held_out = np.array([row.draw % 5 == 0 for row in rows], bool)
    held_out &= np.isin(labels, labels[~held_out])
    model = _fit_sgd(
        languages,
        list(_iter_subword_bags(texts.filter(~held_out))),
        labels[~held_out],
        epochs,
    )
    if not held_out.any():
        return model
    return _calibrate_model(model, texts.filter(held_out), labels[held_out], precision)


def _iter_subword_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct subword buckets and their relative frequencies."""
    for batch_start in range(0, len(texts), TEXTS_PER_STEP):
        buckets, bounds = _hash_subwords(
            texts[batch_start : batch_start + TEXTS_PER_STEP]
        )
        for start, end in pairwise(bounds):
            text_buckets = buckets[:, start:end]
            unique_buckets, counts = np.unique(
                text_buckets[text_buckets > 0], return_counts=True
            )
            yield unique_buckets.astype(np.int32), (counts / counts.sum()).astype(
                np.float32
            )


def _fit_sgd(
    languages: Sequence[str], bags: Sequence[tuple], labels: np.ndarray, epochs: int
) -> LanguageModel:
    """Minimize log loss with SGD, using one passage per step and linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << HASH_BUCKET_BITS, EMBEDDING_DIM), np.float32)
    seen = np.zeros(len(embeddings), bool)
    weights = rng.normal(size=(EMBEDDING_DIM, len(languages))).astype(np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for i, learning_rate in zip(
        order, np.linspace(1, 0, len(order), False, dtype=np.float32)
    ):
        buckets, frequencies = bags[i]
        vectors = embeddings[buckets]
        mean = frequencies @ vectors
        logits = mean @ weights
        errors = np.exp(logits - np.logaddexp.reduce(logits))
        errors[labels[i]] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, learning_rate * (weights @ errors)
        )
        weights -= np.outer(mean, learning_rate * errors)
        seen[buckets] = True
    return LanguageModel(tuple(languages), embeddings, weights, seen)


def _calibrate_model(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, precision: float
) -> LanguageModel:
    logits, n_subwords, coverage = model.evidence(texts)
    param_grid = product(2 ** np.arange(-7, 3, 0.5), (0, 0.25, 0.5, 0.75, 1))
    best_model = max(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=lambda candidate: candidate.log_chances(logits, n_subwords)[
            range(len(labels)), labels
        ].sum(),
    )
    probs = np.exp(best_model.log_chances(logits, n_subwords))
    threshold = find_precision_threshold(
        probs.max(axis=1), probs.argmax(axis=1) == labels, precision
    )
    return replace(
        best_model, min_score=threshold, min_seen=float(np.quantile(coverage, 0.01)) / 2
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, using only text.

    A prediction is rejected if its score is below the model's threshold, or if too few of the
    text's subwords were seen in training, as with an unknown script. Texts that are null or have no
    letters are labelled ``und``, scored 0 and rejected; all others are scored in full. Ties go to
    the first language in code point order. Empty input returns no rows. Duplicate rows and columns
    with other names are preserved.
    """
    return with_struct_fields(
        docs,
        apply_text_kernel(lambda: model, PREDICTION_SCHEMA),
        PREDICTION_SCHEMA.names,
    )
