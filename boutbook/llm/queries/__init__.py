"""Entry points that run each corpus operator on a data directory with its production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang), ``labels.parquet`` (doc_id,
quality, toxic) and ``benchmark.parquet`` (item_id, text). Results replace long values with digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from boutbook.llm import pii, secret_scan
from boutbook.llm.batches import limit_arrow_batches
from boutbook.llm.decontamination import find_contamination
from boutbook.llm.exact_dedup import mark_exact_duplicates
from boutbook.llm.filter_audit import audit_filter_orders
from boutbook.llm.language import identify_language, train_language_model
from boutbook.llm.lexicon_training import train_lexicon
from boutbook.llm.line_dedup import remove_repeated_lines
from boutbook.llm.near_dedup import mark_near_duplicates
from boutbook.llm.packing import (
    SEQUENCE_LENGTH,
    tokenize_into_pieces,
    estimate_group_count,
    pack_pieces,
)
from boutbook.llm.pii_examples import generate_labelled_sentences
from boutbook.llm.rows import text_or_empty
from boutbook.llm.secret_examples import generate_labelled_tokens
from boutbook.llm.sharding import assign_shards, generate_shard_names, write_shards
from boutbook.llm.spans import sort_by
from boutbook.llm.text_facts import compute_text_stats
from boutbook.llm.token_counts import count_tokens
from boutbook.llm.toxicity import Lexicon, score_toxicity
from boutbook.queries.inputs import Inputs
from boutbook.scale.joins import lookup
from boutbook.sources.scratch import new_output_path

NUM_SHARDS = 256
TOXICITY_THRESHOLD = 0.7
EOS_TOKEN_ID = 1
# Failure condition per quality filter: too short, repetitive, excess uppercase, markup, duplicate.
QUALITY_FAILURE_CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "has_markup",
    "E": "is_copy",
}


def held_out() -> Column:
    """Return whether a document is in the one-third evaluation split excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labels in ``data_dir``, excluding the held-out split."""
    labels = Inputs(spark, data_dir).table("labels").filter(~held_out())
    return train_lexicon(_documents(spark, data_dir), labels)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of rule spans, and all spans by offset."""
    docs = _documents(spark, data_dir)
    model = secret_scan.train_randomness_model(generate_labelled_tokens(docs))
    kinds = (*secret_scan.RULE_KINDS, secret_scan.MODEL_KIND)
    spans = sort_by(
        col("spans"), lambda span: [span["start"], _span_kind_position(span, kinds)]
    )
    return _build_span_report(
        secret_scan.find_secrets(docs, model), spans, secret_scan.RULE_KINDS
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and return each written document's slot, shard and size."""
    sharded_docs = assign_shards(
        _documents(spark, data_dir), generate_shard_names(NUM_SHARDS)
    )
    written_docs = write_shards(sharded_docs, new_output_path(spark, "shards"))
    return written_docs.select("doc_id", "slot", "shard", _n_bytes())


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its probability and a flag for rejected predictions."""
    docs = _documents(spark, data_dir)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, sorted by kind and offset, and its redacted text digest."""
    model = pii.train_span_model(generate_labelled_sentences(spark))
    scanned_docs = pii.find_personal_data(_documents(spark, data_dir), model)
    kinds = (*pii.RULE_KINDS, *pii.MODEL_KINDS)
    spans = sort_by(
        col("spans"), lambda span: [_span_kind_position(span, kinds), span["start"]]
    )
    redacted_digest = sha2(coalesce("redacted", lit("")), 256).alias("redacted_sha256")
    return _build_span_report(scanned_docs, spans, pii.RULE_KINDS, redacted_digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return mark_near_duplicates(_documents(spark, data_dir))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the matched items."""
    benchmark = Inputs(spark, data_dir).table("benchmark")
    return find_contamination(_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1 and flag scores that reach the threshold."""
    scored = score_toxicity(
        _documents(spark, data_dir), train_toxicity_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return pack_documents(_documents(spark, data_dir), with_ids=False)


def pack_documents(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Pack ``docs`` and return each piece with a checksum of its token ids and optionally the ids."""
    packed = pack_pieces(
        tokenize_into_pieces(docs, EOS_TOKEN_ID), estimate_group_count(docs)
    )
    piece_columns = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    packed = packed.select(*piece_columns, "ids", "sequence_id", "offset")
    return packed if with_ids else packed.drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ at most in whitespace, and identify the one to keep."""
    marked_docs = mark_exact_duplicates(_documents(spark, data_dir))
    return marked_docs.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length."""
    over_limit = (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit")
    counts = count_tokens(_documents(spark, data_dir))
    return counts.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per language at each step of all 120 orderings of the five quality filters.

    A document is good or toxic if any of its labels says so. Documents with a null id are unlabelled.
    """
    labels = (
        Inputs(spark, data_dir)
        .table("labels")
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    labels = labels.agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    return audit_filter_orders(
        lookup(
            compute_text_stats(_documents(spark, data_dir), ["lang"]),
            labels,
            ["doc_id"],
        ),
        {
            name: expr(condition)
            for name, condition in QUALITY_FAILURE_CONDITIONS.items()
        },
        part=col("lang"),
        losses={"good_lost": col("good"), "toxic_lost": col("toxic")},
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines repeated in five or more documents; return counts and a digest of what remains."""
    deduplicated = remove_repeated_lines(_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit the session's Arrow batch size and load the documents table."""
    limit_arrow_batches(spark)
    return Inputs(spark, data_dir).table("documents")


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def _span_kind_position(span: Column, kinds: Sequence[str]) -> Column:
    return array_position(lit(list(kinds)), span["kind"])


def _build_span_report(
    scanned_docs: DataFrame,
    sorted_spans: Column,
    rule_kinds: Sequence[str],
    *extra_columns: Column,
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scanned_docs.withColumn("spans", sorted_spans).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(serialize_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        *extra_columns,
    )
