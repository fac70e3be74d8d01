"""Test Viterbi decoding against brute-force search, and language identification on held-out and mixed-language text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tarnflow.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tarnflow.llm.queries import document_languages
from tarnflow.llm.viterbi import viterbi_decode
from tests.llm.support import read_table_rows, make_documents_df

SENTENCES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund und läuft zurück in den dunklen Wald",
    "en": "The quick brown fox jumps over the lazy dog and then runs back through the woods with the others",
    "ja": "すばやい茶色の狐がのろまな犬を飛び越えて森へ帰ります",
    "ru": "Быстрая бурая лиса прыгает через ленивую собаку и убегает обратно в лес",
    "zh": "敏捷的棕色狐狸跳过了那只懒狗然后跑回森林",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *SENTENCES.items(),
        ("en", None),
        ("en", ""),
        (None, "Αυτό δεν έχει ετικέτα"),
    ]
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


@pytest.mark.parametrize("penalty", [0, 3, 50])
def test_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(penalty)
    lengths = rng.integers(0, 7, 40)
    scores = rng.integers(-6, 1, (3, lengths.sum()))
    runs = viterbi_decode(scores, lengths, penalty)
    labels = np.repeat(runs[:, 3], runs[:, 2] - runs[:, 1])

    def score_path(path, start):
        n_switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[label, start + step] for step, label in enumerate(path))
            - penalty * n_switches
        )

    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=length)
        )
        assert score_path(labels[start : start + length], start) == best_score


def test_splits_mixed_text_into_spans_but_ignores_single_loanword(spark, model):
    mixed_text = (
        f"😀 {SENTENCES['en']}. {SENTENCES['de']}, лиса! {SENTENCES['en'].upper()}"
    )
    loanword_text = SENTENCES["en"].replace("lazy", "zurück")
    mixed_row, loanword_row = sorted(
        identify_languages(
            make_documents_df(spark, [mixed_text, loanword_text]), model
        ).collect()
    )
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in mixed_row.lang_spans
    ] == [
        ("en", SENTENCES["en"]),
        ("de", SENTENCES["de"]),
        ("ru", "лиса"),
        ("en", SENTENCES["en"].upper()),
    ]
    assert (mixed_row.lang_pred, round(mixed_row.lang_score, 1)) == ("en", 0.7)
    assert loanword_row.lang_spans == [(0, len(loanword_text), "en")]


def test_falls_back_to_script_for_unseen_ngrams(spark, model):
    result = sorted(
        identify_languages(
            make_documents_df(spark, ["щхэ", "狐狸ヌヌ", "森林的"]), model
        ).collect()
    )
    assert [row.lang_pred for row in result] == ["ru", "ja", "zh"]


def test_handles_edge_cases_and_long_texts(spark, model):
    long_text = f"{SENTENCES['en']} " * 900 + f"{SENTENCES['de']} " * 1500
    docs = make_documents_df(
        spark, [None, "", "12 + \u0301 ?", "αβγ", long_text, long_text]
    ).withColumn("labels", lit(1))
    result = sorted(
        identify_languages(docs.withColumn("lang_pred", lit("old")), model).collect()
    )
    assert [(row.lang_pred, row.lang_score) for row in result[:4]] == [
        ("und", 0.0)
    ] * 3 + [("de", 0.0)]
    assert result[4][1:] == result[5][1:]
    assert [span.lang for span in result[4].lang_spans] + [result[4].lang_pred] == [
        "en",
        "de",
        "de",
    ]
    assert sorted(drop_unidentified(docs, model).collect()) == [
        (4, long_text, 1),
        (5, long_text, 1),
    ]


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, ["words", None]).withColumn(
        "lang", lit(None).cast("string")
    )
    result = identify_languages(docs, train_language_model(docs)).collect()
    assert [(row.lang_pred, row.lang_score) for row in result] == [("und", 0.0)] * 2


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    result = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_accuracy_with_small_training_sample(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result = identify_languages(docs, train_language_model(docs, rows_per_language=15))
    assert (
        result.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0] > 0.98
    )


def test_learns_hundreds_of_rare_languages(spark):
    # Each synthetic language has a single word, made of ideographs that no other language uses.
    words = [
        "".join(chr(0x4E00 + 5 * lang_index + offset) for offset in range(5))
        for lang_index in range(300)
    ]
    rows = [
        (f"x{lang_index:03}", f"{word} " * 5) for lang_index, word in enumerate(words)
    ]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = train_language_model(docs)
    assert len(model.languages) == 300
    assert all(
        row.lang_pred == row.lang for row in identify_languages(docs, model).collect()
    )
    assert drop_unidentified(docs, model).count() == 300


def test_rejects_more_labels_than_max_languages(spark):
    docs = spark.createDataFrame(list(SENTENCES.items()), "lang string, text string")
    assert train_language_model(docs, max_languages=5).languages == list(SENTENCES)
    with pytest.raises(ValueError, match="max_languages=4"):
        train_language_model(docs, max_languages=4)
