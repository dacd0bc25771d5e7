"""Detect credentials in text using only built-in Spark functions.

Regex rules match known formats. Any other token of at least 12 characters (the shortest value the
rules accept) is scored by two character-level Markov chains, one trained on random strings and one
on ordinary identifiers. It is flagged as a secret if it is far more likely under the first.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    instr,
    length,
    lit,
    percentile,
    regexp_extract,
    split,
    transform,
    xxhash64,
)

from boutbook.llm.rows import text_or_empty
from boutbook.llm.spans import let, matches, merge_spans, build_rule_spans, span
from boutbook.sources.scratch import materialize

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_KEY_PATTERN = "[0-9a-f]{16,}"
MIN_ASSIGNED_CHARS = 12
TOKEN_PATTERN = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_ASSIGNED_CHARS},}}+={{0,2}}"
UUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$"

# Markov states are these characters, indexed from 1. State 0 is the start or any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1
# Pseudocount: a state's own counts outweigh the unigram prior after this many observations.
SMOOTHING = 20


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios per transition: log P(step | random) - log P(step | ordinary).

    A token is classified as a secret if its transition scores sum to more than ``threshold``.
    """

    steps: tuple[float, ...]
    threshold: float = 0.0

    def step_table(self) -> Column:
        """Return ``steps`` as an array column."""
        serialized = lit(",".join(f"{score:.3f}" for score in self.steps))
        return split(serialized, ",").cast("array<double>")

    def log_ratio(self, token: Column, table: Column | None = None) -> Column:
        """Return the natural log of the token's likelihood ratio, random versus ordinary."""
        table = self.step_table() if table is None else table
        return aggregate(
            _extract_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + table[transition],
        )


def _extract_transitions(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * NUM_STATES + state,
        )

    return let(
        transform(split(token, ""), lambda char: instr(lit(ALPHABET), char)),
        encode_transitions,
    )


def train_randomness_model(
    samples: DataFrame, false_positive_rate: float = 0.001
) -> RandomnessModel:
    """Fit both Markov chains on ``samples`` (``token, random``), ignoring nulls.

    A quarter of the ordinary tokens long enough to be scanned are held out. The threshold is
    calibrated to give ``false_positive_rate`` on those tokens, with a minimum of 0.
    """
    valid_samples = materialize(samples.filter("random IS NOT NULL AND token <> ''"))
    held_out = (
        ~col("random")
        & col("token").rlike(TOKEN_PATTERN)
        & (xxhash64("token") % 4 == 0)
    )
    transitions = valid_samples.filter(~held_out).select(
        "random", explode(_extract_transitions(col("token")))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy(transitions.columns).count().collect()
    ):
        counts[is_random][divmod(transition, NUM_STATES)] = count
    probabilities = zip(
        _estimate_transition_probabilities(counts[True]),
        _estimate_transition_probabilities(counts[False]),
    )
    model = RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in probabilities)
    )

    score = F.round(model.log_ratio(col("token")), 1).alias("score")
    score_counts = valid_samples.filter(held_out).select(score).groupBy("score").count()
    threshold = score_counts.agg(
        percentile("score", 1 - false_positive_rate, col("count"))
    ).first()[0]
    return replace(model, threshold=max(threshold or 0.0, 0.0))


def _estimate_transition_probabilities(counts: Counter) -> list[float]:
    source_counts = Counter()
    target_counts = Counter(range(NUM_STATES))
    for (source, target), count in counts.items():
        source_counts[source] += count
        target_counts[target] += count
    total = target_counts.total()
    return [
        (counts[source, target] + SMOOTHING * target_counts[target] / total)
        / (source_counts[source] + SMOOTHING)
        for source, target in product(range(NUM_STATES), repeat=2)
    ]


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add ``spans`` (``kind, start, end, score``), sorted by start, for :func:`spans.redact`.

    All rule spans are kept, even if they overlap. The model adds spans of kind ``random``, scored
    by log-likelihood ratio and excluding UUIDs. Null or empty texts have no spans, other texts are
    scanned in full, and empty input gives empty output. Duplicate rows and columns other than
    ``spans`` are preserved. No shuffle is required.
    """
    text = text_or_empty()

    def has_min_value_length(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def score_tokens(table: Column) -> Column:
        tokens = F.filter(
            matches(text, TOKEN_PATTERN),
            lambda token: ~token["value"].rlike(UUID_PATTERN),
        )
        return transform(
            tokens,
            lambda token: span(
                lit(MODEL_KIND), token, model.log_ratio(token["value"], table)
            ),
        )

    # Bind the table once: Spark skips constant folding on in-memory rows and would otherwise
    # reparse it for every transition.
    candidates = let(model.step_table(), score_tokens)
    assignments = matches(
        text, ASSIGNMENT_PATTERN, hint=text.contains(":") | text.contains("=")
    )
    secret_spans = merge_spans(
        build_rule_spans("assign", assignments, has_min_value_length),
        build_rule_spans(
            "access", matches(text, ACCESS_KEY_PATTERN, hint=text.contains("AKIA"))
        ),
        build_rule_spans("hex", matches(text, HEX_KEY_PATTERN)),
        F.filter(candidates, lambda candidate: candidate["score"] > model.threshold),
    )
    return docs.withColumn("spans", secret_spans)
