import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from boutbook.llm import queries
from boutbook.llm.language import (
    HASH_BUCKET_BITS,
    identify_language,
    train_language_model,
)
from tests.llm.support import (
    corpus,
    documents,
    collect_in_id_order,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

# Two synthetic languages that share most of their letters.
LETTERS_BY_LANGUAGE = {"north": "aeiklmnst", "south": "aeolmnprs"}


@pytest.fixture(scope="module")
def model(spark):
    languages = list(LETTERS_BY_LANGUAGE)
    docs = corpus(
        spark,
        [
            make_random_text(n, 60, LETTERS_BY_LANGUAGE[languages[n % 2]])
            for n in range(200)
        ],
    )
    return train_language_model(
        docs.withColumn("lang", lit(languages)[col("doc_id") % 2])
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions_df = (
        queries.languages(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, mean_score = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy >= 0.98
    assert mean_score == pytest.approx(accuracy, abs=0.03)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = corpus(spark, [make_random_text(seed, 20) for seed in range(30)])
    labelled_df = docs.withColumn(
        "lang", when(queries.held_out(), "hidden").otherwise("open")
    )
    labelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert set(
        collect_in_id_order(queries.languages(spark, str(tmp_path)), "lang_pred")
    ) == {"open"}


def test_prediction_does_not_truncate_long_texts(spark, model):
    text = f"{make_random_text(1, 50_000, LETTERS_BY_LANGUAGE['north'])} {make_random_text(2, 150_000, LETTERS_BY_LANGUAGE['south'])}"
    assert collect_in_id_order(
        identify_language(corpus(spark, [text]), model), "lang_pred"
    ) == ["south"]


def test_training_uses_words_at_end_of_long_texts(spark):
    numeric_prefix = "12 345 | " * 2_000
    latin = LETTERS_BY_LANGUAGE["north"]
    cyrillic = "абвгдежзик"
    rows = [(make_random_text(n, 300, latin), "en") for n in range(40)]
    rows += [
        (numeric_prefix + make_random_text(n, 30, cyrillic), "ru") for n in range(10)
    ]
    rows += [(f"{make_random_text(n, 3_000, latin)} ωψφ", "en") for n in range(5)]
    texts, labels = zip(*rows)
    docs = corpus(spark, texts).withColumn("lang", lit(list(labels))[col("doc_id")])
    trained_model = train_language_model(docs)
    assert collect_in_id_order(
        identify_language(docs, trained_model), "lang_pred"
    ) == list(labels)
    assert trained_model.seen[subword_buckets("ωψφ")].all()


def subword_buckets(text):
    buckets = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        ngrams = (
            padded[i : i + n] for n in range(1, 6) for i in range(len(padded) - n + 1)
        )
        for ngram in filter(str.strip, ngrams):
            hash_value = 0
            for char in ngram:
                hash_value = (
                    (hash_value ^ hash_value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
                )
            buckets.append(max(hash_value >> 32 - HASH_BUCKET_BITS, 1))
    return buckets


def test_predictions_match_mean_subword_embedding_reference(spark, model):
    texts = [
        f"{make_random_text(n, 1 + n % 3, 'aeioklmnprst')}, É-7" for n in range(60)
    ]
    predictions = collect_sorted_tuples(
        identify_language(corpus(spark, texts), model), "doc_id", "lang_pred", "score"
    )
    for (_, language, score), buckets in zip(
        predictions, map(subword_buckets, texts), strict=True
    ):
        logits = model.embeddings[buckets].mean(axis=0, dtype=float) @ model.weights
        exp_logits = np.exp(
            (logits - logits.max()) * model.sharpness * len(buckets) ** model.growth
        )
        assert language == model.languages[exp_logits.argmax()]
        assert score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4)


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=0 * model.weights)
    predictions_df = identify_language(corpus(spark, ["some words"]), zero_weight_model)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [
        ("north", pytest.approx(0.5))
    ]


def test_rejects_unknown_script(spark, model):
    texts = [
        make_random_text(999, 80, "абвгдежзик"),
        make_random_text(999, 80, LETTERS_BY_LANGUAGE["north"]).upper(),
    ]
    assert collect_in_id_order(
        identify_language(corpus(spark, texts), model), "rejected"
    ) == [True, False]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, "12 + 3"), (1, None), (1, None), (2, ""), (3, " \n😀")]
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, *rows)), model
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ] * len(rows)
    assert identify_language(corpus(spark, []), model).count() == 0


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = corpus(spark, ["some words"]).withColumn("lang", lit(None).cast("string"))
    assert collect_in_id_order(
        identify_language(docs, train_language_model(docs)), "lang_pred"
    ) == ["und"]
