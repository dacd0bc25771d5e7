"""Test toxicity scoring and lexicon training. The insults and obfuscations are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col

from boutbook.llm import queries
from boutbook.llm.lexicon_training import train_lexicon
from boutbook.llm.toxicity import TextNormalizer, Lexicon, drop_toxic, score_toxicity
from boutbook.sources.tables import create_local_dataframe
from tests.llm.support import (
    LABELS_SCHEMA,
    corpus,
    documents,
    replace_random_words,
    collect_in_id_order,
    make_random_text,
    make_fuzz_texts,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

LEXICON = Lexicon({"idiot*": 5.0, "trash": 5.0, "shut up": 2.0, "loser": 1.0})


@pytest.mark.parametrize(
    "text, folded",
    [
        ("You 1D10T!", "you idiot"),
        ("іdіоt ＴＲＡＳＨ", "idiot trash"),
        ("tr@$h, i\u200bdi\xadot", "trash idiot"),
        ("idiot$$$ pays $5 in 2024", "idiot pays in"),
        ("año idio7", "año idiot"),
    ],
)
def test_normalizes_obfuscated_text(text, folded):
    assert TextNormalizer().words(text) == folded.split()


def test_matches_words_stems_and_phrases_outside_exception_phrases(spark):
    expected_hits = {
        "trash trash, 1diots!": {"trash": 2, "idiot*": 1},
        "trashy nonidiot": {},
        "105er": {"loser": 1},
        "Shut\n up": {"shut up": 1},
        "the trash can is idiot-proof": {},
        "trash bags for you, trash": {"trash": 1},
        "trash cannot": {"trash": 1},
    }
    assert collect_in_id_order(
        score_toxicity(corpus(spark, expected_hits), LEXICON), "hits"
    ) == list(expected_hits.values())


def test_matches_greek_capitals_ambiguous_digits_and_unspaced_scripts(spark):
    lexicon = Lexicon(dict.fromkeys(["moron", "kill", "νους", "笨蛋", "バカ"], 5.0))
    expected_hits = {
        "MOROΝ ΜΟRΟΝ": {"moron": 2},
        "ki1l k1ll k111 kil1": {"kill": 4},
        "kiii klll morov": {},
        "ΝΟΥΣ νους": {"νους": 2},
        "你这个笨蛋啊，お前はバカだ他是moron吗": {"笨蛋": 1, "バカ": 1, "moron": 1},
        "笨重的鸡蛋": {},
    }
    assert collect_in_id_order(
        score_toxicity(corpus(spark, expected_hits), lexicon), "hits"
    ) == list(expected_hits.values())


def test_scores_match_regex_reference_implementation(spark):
    fragments = [
        "idiot",
        "1d10t",
        "s",
        "trash",
        "TR45H",
        " can",
        "shut",
        " up",
        "1oser",
        " ",
        ", ",
    ]
    pattern_weights = {
        r"\b[i1]d[i1][o0]t": 5.0,
        r"\btr[a4][s5]h\b(?!\W+cans?\b)": 5.0,
        r"\bshut\W+up\b": 2.0,
        r"\b1oser\b": 1.0,
    }
    texts = make_fuzz_texts(fragments, 500, 20)
    expected = []
    for text in map(str.lower, texts):
        total_weight = sum(
            weight * len(re.findall(pattern, text))
            for pattern, weight in pattern_weights.items()
        )
        word_count = len(re.findall(r"\w+", text))
        expected.append(1 / (1 + math.exp(3 - total_weight * 250 / (250 + word_count))))
    scores = collect_in_id_order(score_toxicity(corpus(spark, texts), LEXICON), "score")
    assert scores == pytest.approx(expected)


def test_scores_are_length_normalized_and_use_full_text(spark):
    filler = "fine " * 100_000
    texts = ["idiot", f"{filler}idiot", filler, filler + "idiot " * 2_000]
    scores = collect_in_id_order(score_toxicity(corpus(spark, texts), LEXICON), "score")
    short_score, diluted_score, clean_score, toxic_suffix_score = scores
    assert min(short_score, toxic_suffix_score) > 0.7 > diluted_score > clean_score


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall, precision = predictions_df.selectExpr(
        "avg(predicted) FILTER (WHERE toxic = 1)",
        "avg(toxic) FILTER (WHERE predicted = 1)",
    ).first()
    assert recall >= 0.9 and precision >= 0.95


def test_training_learns_toxic_term_but_not_benign_words_from_duplicates(spark):
    texts = [f"{make_random_text(n, 30)} zorblat{'aeiou'[n % 5]}" for n in range(30)]
    texts += [f"{make_random_text(0, 30)} zorblata"] * 6 + [
        make_random_text(n, 30) for n in range(100, 300)
    ]
    label_rows = [(doc_id, int(doc_id < 36)) for doc_id in range(len(texts))]
    labels_df = create_local_dataframe(
        spark, [*label_rows, label_rows[0], (None, 1), (40, None)], LABELS_SCHEMA
    )
    lexicon = train_lexicon(corpus(spark, texts), labels_df, LEXICON)
    eval_df = corpus(
        spark, ["you zorblatyx", "you idiot idiot", make_random_text(0, 30)]
    )
    learned_term_score, seed_term_score, benign_score = collect_in_id_order(
        score_toxicity(eval_df, lexicon), "score"
    )
    assert min(learned_term_score, seed_term_score) > 0.7 > benign_score


def train_lexicon_from_texts(spark, toxic_texts, clean_texts):
    label_rows = enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    return train_lexicon(
        corpus(spark, toxic_texts + clean_texts),
        create_local_dataframe(spark, label_rows, LABELS_SCHEMA),
    )


def test_training_counts_duplicates_of_long_toxic_document_once(spark):
    long_text = make_random_text(1_000, 4_000) + " zorblat" * 40
    toxic_texts = [
        f"{make_random_text(n, 30)} {('zorblat', 'quuxnik')[n % 2]}" for n in range(40)
    ]
    toxic_texts += [long_text] * 150 + [
        replace_random_words(long_text, 40, n) for n in range(150)
    ]
    lexicon = train_lexicon_from_texts(
        spark, toxic_texts, [make_random_text(n, 30) for n in range(100, 400)]
    )
    assert set(lexicon.weights) == {"zorblat", "quuxnik"}
    eval_df = corpus(spark, ["you quuxnik", long_text, make_random_text(1_000, 4_000)])
    other_term_score, duplicate_score, benign_score = collect_in_id_order(
        score_toxicity(eval_df, lexicon), "score"
    )
    assert min(other_term_score, duplicate_score) > 0.7 > benign_score


def test_training_learns_toxic_term_ranked_below_thousands_of_candidates(spark):
    words = make_random_text(1_000, 8_000).split()
    toxic_texts = [
        " ".join(random.Random(n).sample(words, len(words))) for n in range(20)
    ]
    toxic_texts += [f"{make_random_text(n, 30, 'äöüß')} quuxnik" for n in range(12)]
    lexicon = train_lexicon_from_texts(
        spark, toxic_texts, [make_random_text(n, 30, "äöüß") for n in range(100, 300)]
    )
    assert score_toxicity(corpus(spark, ["quuxnik"]), lexicon).first().score > 0.7


def test_training_learns_toxic_term_in_unspaced_text(spark):
    alphabet = "".join(map(chr, range(0x4E00, 0x4E80))) + "笨蛋"
    clean_texts = [
        make_random_text(seed, 12, alphabet).replace(" ", "").replace("笨蛋", "")
        for seed in range(200)
    ]
    lexicon = train_lexicon_from_texts(
        spark,
        [f"{text[:20]}笨蛋{text[20:]}" for text in clean_texts[:40]],
        clean_texts[40:],
    )
    eval_df = corpus(spark, ["你这个笨蛋啊", "笨重的鸡蛋"])
    toxic_score, benign_score = collect_in_id_order(
        score_toxicity(eval_df, lexicon), "score"
    )
    assert toxic_score > 0.7 > benign_score


def test_single_class_training_returns_empty_lexicon_and_logs_message(spark, caplog):
    assert train_lexicon_from_texts(spark, ["zorblat"], []).weights == {}
    assert "no toxic term" in caplog.text


def test_training_keeps_near_duplicates_with_different_labels(spark):
    clean_texts = [make_random_text(n, 100) for n in range(30)]
    lexicon = train_lexicon_from_texts(
        spark, [f"{text} zorblat" for text in clean_texts], clean_texts
    )
    assert set(lexicon.weights) == {"zorblat"}


def test_training_excludes_held_out_labels(spark, folder_of):
    data_dir = folder_of(
        f"{make_random_text(n, 9)} {'zorblat' * (n % 2)}" for n in range(200)
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    toxic_label = (queries.held_out() & col("text").contains("zorblat")).cast("int")
    docs.select("doc_id", toxic_label.alias("toxic")).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    assert queries.train_toxicity_lexicon(spark, data_dir).weights == {}


def test_handles_nulls_duplicates_column_conflicts_and_empty_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, (None, "idiot"), (1, None), (1, None), (2, ""))
    )
    filtered_df = drop_toxic(docs, LEXICON, 0.7)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (1, "score"),
        (1, "score"),
        (2, "score"),
    ]
    assert (
        score_toxicity(docs, Lexicon({}, exceptions=())).filter("score < 0.05").count()
        == 4
    )
    assert score_toxicity(corpus(spark, []), LEXICON).count() == 0
    assert (
        train_lexicon(
            docs, create_local_dataframe(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
        ).weights
        == {}
    )
