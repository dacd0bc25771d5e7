"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from boutbook.llm import pii, queries
from boutbook.llm.boosting import fit_trees, build_margin_sql, margins
from boutbook.llm.calibration import (
    fit_platt_scaling,
    find_precision_threshold,
    sigmoid,
)
from boutbook.llm.pii import find_personal_data, train_span_model
from boutbook.llm.pii_examples import generate_labelled_sentences
from boutbook.schemas import INT, record
from boutbook.sources.tables import create_local_dataframe
from tests.llm.personal_sentences import SENTENCES
from tests.llm.support import (
    corpus,
    documents,
    collect_in_id_order,
    make_fuzz_texts,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, collect_sorted_tuples


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])
    )
    return 13 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_labelled_sentences(spark))


def test_rule_based_spans_match_regex_reference(spark, folder_of):
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        "-",
        " ",
        "+",
        "+1 ",
        "(",
        ")",
        "😀",
        "\n",
        "_",
        "0",
        "00255",
    ]
    fragments += [
        "256",
        "1.2",
        ".3.4",
        "4111 1111 1111 1111",
        "5550",
        "123",
        "99999999999999999999",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *make_fuzz_texts(fragments, 500, 30),
    ]
    result_rows = collect_sorted_tuples(
        queries.personal_data_spans(spark, folder_of(texts))
    )

    for text, (_, *counts, digest, serialized_spans, _) in zip(
        texts, result_rows, strict=True
    ):
        expected = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert serialized_spans.split(",")[: len(expected)] == expected
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in RULES
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
    assert all(sum(row[column] for row in result_rows) > 10 for column in (1, 2, 3, 4))


def test_redaction_depends_on_format_and_context(spark, model):
    expected_redactions = {
        "Please call 2025550143 tonight": "Please call [LOCAL_PHONE] tonight",
        "Reach us: (202) 555-0143.": "Reach us: [LOCAL_PHONE].",
        "Her SSN is 078051120, thanks": "Her SSN is [NATIONAL_ID], thanks",
        "He was born 1984-03-17 in Ulm": "He was born [BIRTH_DATE] in Ulm",
        "jane [at] example [dot] org wrote": "[SPELLED_EMAIL] wrote",
        "from 2001:db8::8a2e:370:7334 today": "from [IPV6] today",
        "😀 a@b.org and 10.0.0.1": "😀 [EMAIL] and [IP]",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "Released 1984-03-17 in Ulm",
        "It ran from 12:30:45 on",
        "the count was 7086638319846193 in all",
        "build 300.12.400.17 failed",
    ]
    result_df = find_personal_data(
        corpus(spark, [*expected_redactions, *non_pii_texts]), model
    )
    assert collect_in_id_order(result_df, "redacted") == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_reach_90_percent_on_handwritten_sentences(spark, model):
    texts = [re.sub("[«»]", "", sentence) for sentence in SENTENCES]
    expected = {
        (n, value)
        for n, sentence in enumerate(SENTENCES)
        for value in re.findall("«(.*?)»", sentence)
    }
    spans_by_doc = collect_in_id_order(
        find_personal_data(corpus(spark, texts), model), "spans"
    )
    predicted = {
        (n, texts[n][span.start : span.end])
        for n, spans in enumerate(spans_by_doc)
        for span in spans
    }
    mismatches = [(texts[n], value) for n, value in sorted(predicted ^ expected)]
    assert len(predicted & expected) >= 0.9 * max(
        len(predicted), len(expected)
    ), mismatches


def test_context_cue_applies_to_every_item_in_long_list(spark, model):
    numbers = ", ".join(str(2025550100 + n) for n in range(40))
    texts = [f"Phone: {numbers}", f"{numbers} are their phones", f"Invoices: {numbers}"]
    spans_by_doc = collect_in_id_order(
        find_personal_data(corpus(spark, texts), model), "spans"
    )
    assert list(map(len, spans_by_doc)) == [40, 40, 0]


def test_cue_words_are_learned_only_from_labelled_texts(spark):
    # Both cue words are synthetic. Only "zorbel" indicates a phone number, and it follows the number.
    training_df = spark.range(400).selectExpr(
        "concat(2025550000 + id, if(id % 2 = 0, ' zorbel', ' quuxum')) AS text",
        "if(id % 2 = 0, array(struct('local_phone' AS kind, 0 AS start, 10 AS end)), NULL) spans",
    )
    trained_model = train_span_model(training_df)
    assert trained_model.cues == {"zorbel": "local_phone", "quuxum": "harmless"}


def test_candidates_and_format_features_match_regex_reference(spark):
    fragments = [
        "202",
        "5550143",
        "-",
        " ",
        ".",
        "/",
        "(",
        ") ",
        "DE89",
        " 3704",
        "é😀 ",
        "Z",
        "19",
    ]
    texts = make_fuzz_texts(fragments, 200, 25)
    candidates_df = corpus(spark, texts).withColumn(
        "found", pii.candidates(col("text"), 60)
    )
    for text, candidates in zip(texts, collect_in_id_order(candidates_df, "found")):
        expected = [
            (kind, *match.span(), len(match[0]), sum(map(str.isdigit, match[0])))
            for kind, pattern in pii.NUMBER_PATTERNS.items()
            for match in re.finditer(
                pattern.replace(r"\p{L}", "[A-Zé]"), text, re.ASCII
            )
        ]
        assert [
            (*candidate[:3], *candidate.format[len(pii.MODEL_KINDS) :][:2])
            for candidate in candidates
        ] == expected


def test_precision_and_recall_reach_95_percent_on_held_out_sentences(spark, model):
    held_out_df = generate_labelled_sentences(spark, 1_000, seed=1).withColumnRenamed(
        "spans", "known"
    )
    evaluation_df = find_personal_data(held_out_df, model).selectExpr(
        "size(known) > 0",
        "exists(known, k -> exists(spans, s -> s.start <= k.start AND k.end <= s.end))",
        "exists(spans, s -> s.score IS NOT NULL)",
    )
    has_pii, is_covered, is_flagged = np.array(evaluation_df.collect()).T
    assert is_covered[has_pii].mean() >= 0.95
    assert has_pii[is_flagged].mean() >= 0.95


def test_trees_learn_feature_interaction_and_margins_match_sql(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = fit_trees(features[:400], labels[:400], count=10)
    expected = margins(trees, features[400:])
    assert ((expected > 0) == labels[400:]).all()
    features_df = create_local_dataframe(
        spark, zip(features[400:].tolist()), record(f=ArrayType(INT))
    )
    assert [
        m for (m,) in features_df.selectExpr(build_margin_sql(trees, "f")).collect()
    ] == pytest.approx(expected)


def test_calibration_recovers_platt_parameters_and_lowest_threshold_meeting_precision():
    rng = np.random.default_rng(0)
    raw_margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(raw_margins)) < sigmoid(0.5 * raw_margins - 1)
    assert fit_platt_scaling(raw_margins, labels) == pytest.approx((0.5, -1), abs=0.06)
    scores = np.array([0.9, 0.8, 0.7, 0.6, 0.6])
    is_correct = np.array([1, 1, 1, 1, 0])
    assert find_precision_threshold(scores, is_correct, 0.9) == 0.7
    assert find_precision_threshold(scores, 0 * is_correct, 0.9) == 1.0


def test_long_repetitive_texts_do_not_overflow_stack_or_hang(spark, model):
    texts = ["1 " * 20_000, "a" * 300_000 + " @ x a@b.org", "a@b" + ".c" * 50_000]
    spans_by_doc = collect_in_id_order(
        find_personal_data(corpus(spark, texts), model), "spans"
    )
    rule_spans = [
        [span[:3] for span in spans if span.score is None] for spans in spans_by_doc
    ]
    assert rule_spans == [[], [("email", 300_005, 300_012)], [("email", 0, 100_003)]]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        documents(spark, (None, "a@b.c"), (1, None), (1, None), (2, ""))
    )
    result_df = find_personal_data(docs, model)
    assert result_df.columns == [*docs.columns, "redacted"]
    assert collect_sorted_tuples(result_df, "doc_id", "redacted") == [
        (1, None),
        (1, None),
        (2, ""),
        (None, "[EMAIL]"),
    ]
    assert find_personal_data(corpus(spark, []), model).count() == 0


def test_plan_has_no_python_udfs_or_shuffles(spark, small_dir, model):
    result_df = find_personal_data(
        spark.read.parquet(f"{small_dir}/documents.parquet"), model
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
