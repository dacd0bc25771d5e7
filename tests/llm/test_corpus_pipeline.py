"""Tests for the corpus pipeline. All languages and insults are synthetic."""

from boutbook.sources.tables import create_local_dataframe
from corpus_pipeline import remove_toxic
from tests.llm.support import LABELS_SCHEMA, replace_random_words, make_random_text

INSULT_BY_ALPHABET = {
    "abcdefghijklm": "zorblat",
    "nopqrstuvwäöü": "quüxnik",
    "aeiouñrstlmnd": "ñarfudo",
    "бгджзилпфцчшя": "бжядлиц",
}


def test_removes_toxic_texts_in_all_languages_when_skewed_by_long_duplicates(
    spark, folder_of
):
    languages = list(INSULT_BY_ALPHABET.items())
    clean = [
        make_random_text(n, 30, alphabet)
        for n, (alphabet, _) in enumerate(languages * 80)
    ]
    toxic = [
        f"{make_random_text(n, 30, alphabet)} {insult}"
        for n, (alphabet, insult) in enumerate(languages * 20, len(clean))
    ]
    long_text = make_random_text(1_000, 6_000) + " zorblat" * 60
    toxic += [long_text] * 100 + [
        replace_random_words(long_text, 30, n) for n in range(100)
    ]
    data_dir = folder_of(clean + toxic)
    labels = enumerate([0] * len(clean) + [1] * len(toxic))
    create_local_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    result_df = remove_toxic(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted(row.doc_id for row in result_df.select("doc_id").collect()) == list(
        range(len(clean))
    )
