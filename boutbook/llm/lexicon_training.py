"""Train a toxicity lexicon from labelled documents in any language."""

import logging
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    length,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    transform,
    when,
)

from boutbook.llm.calibration import sigmoid
from boutbook.llm.chosen_path import ChosenPathConfig, find_component_roots
from boutbook.llm.rows import sample_training_rows
from boutbook.llm.shingles import sketch, sketches_to_matrix
from boutbook.llm.toxicity import (
    UNSPACED_SCRIPT_PATTERN,
    Lexicon,
    normalize_text,
    score_toxicity,
)
from boutbook.sources.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

SHINGLE_WORDS = 5
STEM_LENGTHS = (4, 8)
# Maximum character n-gram length for candidate terms in scripts written without spaces.
UNSPACED_CHARS = 5
# Size limit for broadcasting the terms from toxic documents in the join with clean documents.
BROADCAST_BYTES = 32 * 2**20
# A candidate term must be at least MIN_LIFT times as frequent in toxic documents as in clean ones,
# with a log-likelihood ratio (Dunning's G) of at least MIN_EVIDENCE.
MIN_LIFT = 4
MIN_EVIDENCE = 10.0
TRAINING_STEPS = 400


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon({}),
    sample_rows: int = 20_000,
) -> Lexicon:
    """Extend ``seed_lexicon`` with words and stems, and fit weights to ``labels`` (doc_id, toxic).

    At most ``sample_rows`` labels are sampled, up to half per class, and every term with enough
    evidence in the sample is a candidate. Exact and near duplicates with the same label count as
    one document. Null labels and IDs are skipped; an ID with both labels is treated as toxic. If a
    class has no examples, ``seed_lexicon`` is returned. A warning is logged if the result has no
    terms, since it would reject nothing.
    """
    lexicon = _fit_lexicon(docs, labels, seed_lexicon, sample_rows)
    if not lexicon.weights:
        log.warning(
            "The labels teach no toxic term, so every document will pass as clean"
        )
    return lexicon


def _fit_lexicon(
    docs: DataFrame, labels: DataFrame, seed_lexicon: Lexicon, sample_rows: int
) -> Lexicon:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = broadcast(
        sample_training_rows(doc_labels, sample_rows, col("toxic"))
    )
    sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    sample, class_counts = materialize_measured(
        sample.groupBy("doc_id", "toxic").agg(F.max(normalize_text()).alias("text")),
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )
    if not (class_counts["toxic"] and class_counts["clean"]):
        return seed_lexicon
    groups = _group_near_duplicates(sample)
    groups_df = broadcast(docs.sparkSession.createDataFrame(groups))
    sample = sample.join(groups_df, ["doc_id", "toxic"])
    n_toxic = len(groups.filter(groups["toxic"])["copy_group"].unique())
    terms = materialize(
        _select_discriminative_terms(
            sample, n_toxic, len(groups["copy_group"].unique()) - n_toxic
        )
    )
    evidence = dict(_drop_redundant_stems(terms).select("term", "evidence").collect())
    evidence |= dict.fromkeys(seed_lexicon.weights, MIN_EVIDENCE)
    scored = score_toxicity(sample, replace(seed_lexicon, weights=evidence))
    hit_cols = [map_keys("hits").alias("terms"), map_values("hits").alias("counts")]
    examples = scored.select("doc_id", "toxic", "copy_group", "n_words", *hit_cols)
    return _fit_weights(examples.toArrow().sort_by("doc_id"), evidence, seed_lexicon)


def _group_near_duplicates(sample: DataFrame) -> pa.Table:
    """Return ``doc_id, toxic, copy_group``, grouping texts with similar sketches and equal labels.

    The sample is bounded and each sketch is 256 bytes, so they are compared in memory. Sorting by a
    band of four tokens makes near duplicates adjacent, and each additional band improves recall.
    """
    sketches = sample.select(
        "doc_id", "toxic", sketch(SHINGLE_WORDS)["sketch"].alias("sketch")
    )
    sketches = sketches.toArrow().sort_by("doc_id")
    tokens = sketches_to_matrix(sketches["sketch"])
    is_toxic = sketches["toxic"].to_numpy()
    roots = np.arange(len(tokens))
    min_agreement = ChosenPathConfig().min_agreement
    for band in tokens.view(np.uint64).T:
        order = np.lexsort([band, is_toxic])
        left, right = order[:-1], order[1:]
        is_match = (tokens[left] == tokens[right]).sum(1) >= min_agreement
        is_match &= is_toxic[left] == is_toxic[right]
        roots = find_component_roots(
            len(roots), roots[left[is_match]], roots[right[is_match]]
        )[roots]
    return sketches.drop_columns("sketch").append_column("copy_group", pa.array(roots))


def _extract_stems(word: Column) -> Column:
    lengths = F.filter(sequence(*map(lit, STEM_LENGTHS)), lambda n: n <= length(word))
    return transform(lengths, lambda n: concat(F.left(word, n), lit("*")))


def _extract_terms(sample: DataFrame) -> DataFrame:
    """Return ``copy_group, term`` for words, stems and character n-grams of unspaced scripts."""
    words = array_distinct(split("text", " "))
    word_terms = flatten(
        transform(words, lambda word: array_append(_extract_stems(word), word))
    )
    patterns = (
        f"(?=({UNSPACED_SCRIPT_PATTERN}(?: {UNSPACED_SCRIPT_PATTERN}){{{n_extra}}}))"
        for n_extra in range(1, UNSPACED_CHARS)
    )
    ngrams = concat(*(regexp_extract_all("text", lit(pattern)) for pattern in patterns))
    ngrams = when(
        col("text").rlike(UNSPACED_SCRIPT_PATTERN), array_distinct(ngrams)
    ).otherwise(array())
    terms = explode(concat(word_terms, ngrams)).alias("term")
    return sample.filter("text <> ''").select("copy_group", terms)


def _select_discriminative_terms(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return candidate terms with their ``evidence`` and duplicate group counts per class.

    Terms that would fail the thresholds even with no clean occurrences are pruned before counting
    in the clean documents.
    """

    def g_contribution(count_col: str, class_prior: float) -> Column:
        expected = (col("in_toxic") + col("in_clean")) * class_prior
        return 2 * col(count_col) * F.log(greatest(count_col, lit(1)) / expected)

    def apply_thresholds(counts: DataFrame) -> DataFrame:
        toxic_rate = n_toxic / (n_toxic + n_clean)
        return (
            counts.filter(
                f"in_toxic > 1 AND in_toxic / {n_toxic} >= {MIN_LIFT} * in_clean / {n_clean}"
            )
            .withColumn(
                "evidence",
                g_contribution("in_toxic", toxic_rate)
                + g_contribution("in_clean", 1 - toxic_rate),
            )
            .filter(col("evidence") >= MIN_EVIDENCE)
        )

    def count_groups(terms: DataFrame, count_col: str) -> DataFrame:
        return terms.groupBy("term").agg(count_distinct("copy_group").alias(count_col))

    candidates = count_groups(
        _extract_terms(sample.filter("toxic")), "in_toxic"
    ).withColumn("in_clean", lit(0))
    candidates, metrics = materialize_measured(
        apply_thresholds(candidates).select("term", "in_toxic"),
        bytes=F.sum(octet_length("term") + 32),
    )
    term_lookup = (
        broadcast(candidates)
        if (metrics["bytes"] or 0) <= BROADCAST_BYTES
        else candidates
    )
    clean_counts = count_groups(
        _extract_terms(sample.filter("NOT toxic")).join(
            term_lookup, "term", "left_semi"
        ),
        "in_clean",
    )
    return apply_thresholds(
        candidates.join(clean_counts, "term", "left").fillna(0, ["in_clean"])
    )


def _drop_redundant_stems(terms: DataFrame) -> DataFrame:
    """Drop stems and n-grams with the same toxic count as a longer term; rank by evidence."""
    sub_ngrams = array(
        *(regexp_extract("term", pattern, 1) for pattern in ("^. (.+)", "(.+) .$"))
    )
    subterms = concat(_extract_stems(regexp_replace("term", r".\*$", "")), sub_ngrams)
    redundant = terms.select(explode(subterms).alias("term"), "in_toxic")
    selected = terms.join(redundant, ["term", "in_toxic"], "left_anti")
    return selected.orderBy(desc("evidence"), "term")


def _fit_weights(
    examples: pa.Table, evidence: dict[str, float], seed_lexicon: Lexicon
) -> Lexicon:
    """Fit class-balanced logistic regression with non-negative weights using projected AdaGrad.

    Each duplicate group has the sample weight of one example. Terms with less evidence are
    regularized more strongly, so incidental words get zero weight when a document's toxic terms
    already explain its label.
    """
    hits = examples["terms"].combine_chunks()
    pivot = seed_lexicon.pivot_words
    row_indices = hits.value_parent_indices().to_numpy()
    term_indices = pc.index_in(
        hits.flatten(), pa.array(list(evidence), pa.string())
    ).to_numpy()
    counts = pc.list_flatten(examples["counts"]).to_numpy()
    features = counts * pivot / (pivot + examples["n_words"].to_numpy()[row_indices])
    is_toxic = examples["toxic"].to_numpy()
    groups = examples["copy_group"].to_numpy()
    sample_weights = 1 / np.bincount(groups)[groups]
    toxic_rate = np.average(is_toxic, weights=sample_weights)
    balanced_weights = (
        sample_weights * 0.5 / np.where(is_toxic, toxic_rate, 1 - toxic_rate)
    )
    penalties = MIN_EVIDENCE / np.array(list(evidence.values()))
    prior = np.array([seed_lexicon.weights.get(term, 0.0) for term in evidence])
    params, squared_grad_sum = np.append(prior, seed_lexicon.bias), 1e-9
    for _ in range(TRAINING_STEPS):
        weights, bias = params[:-1], params[-1]
        logits = bias + np.bincount(
            row_indices, features * weights[term_indices], len(is_toxic)
        )
        errors = (sigmoid(logits) - is_toxic) * balanced_weights
        penalty_grad = penalties * (
            np.where(weights < prior, -1, 1) + (weights - prior) / 10
        )
        grad = (
            np.bincount(term_indices, features * errors[row_indices], len(prior))
            + penalty_grad
        )
        grad = np.append(grad, errors.sum())
        squared_grad_sum += grad**2
        params -= 2 * grad / np.sqrt(squared_grad_sum)
        weights.clip(min=0, out=weights)
    term_weights = {
        term: weight for term, weight in zip(evidence, params.tolist()) if weight > 0
    }
    return replace(seed_lexicon, weights=term_weights, bias=float(params[-1]))
