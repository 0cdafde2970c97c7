import random
import zlib

import pytest
from pyspark.sql import functions as F

from tallymill.llm import language_id, queries
from tests.llm.corpora import random_words, read_sample_rows, table
from tests.support import assert_rows_equal, sample_dir

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Train on two synthetic languages with disjoint alphabets, apart from one loanword in each."""
    rng = random.Random(1)
    rows = [
        (i, " ".join([*random_words(rng, 40, "abcde"), "жзжз"]), "latin")
        for i in range(30)
    ]
    rows += [
        (i, " ".join([*random_words(rng, 40, "жзикл"), "abbacdeed"]), "cyrillic")
        for i in range(30, 50)
    ]
    rows += [
        (50, None, "latin"),
        (51, "", "cyrillic"),
        (52, "ккк", None),
        (None, "abc", "latin"),
        rows[0],
    ]
    return language_id.train(table(spark, rows, SCHEMA))


def predict_languages(spark, model, texts):
    predictions_df = table(spark, enumerate(texts)).select(
        "doc_id", language_id.detect_language(spark, model, F.col("text"))
    )
    return [
        (result.language, result.score)
        for _, result in sorted(predictions_df.collect())
    ]


def test_accuracy_on_held_out_documents(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    report = queries.languages(spark, sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct) and all(
        0 <= row.score <= 1 for row in report
    )


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark, model):
    texts = ["ЖЗЖЗ!", "abbacdeed", "abcdeabcdeabcde", "клклиижзклклии", "xxжxx"]
    texts += ["e" * 300_000, "abc " * 9 + "жик " * 50_000]
    expected = [
        "latin",
        "cyrillic",
        "latin",
        "cyrillic",
        "cyrillic",
        "latin",
        "cyrillic",
    ]
    assert [
        language for language, _ in predict_languages(spark, model, texts)
    ] == expected


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, model
):
    assert predict_languages(spark, model, [None, "", " 12 + 3 ́", "漢字"]) == [
        ("und", 0.0)
    ] * 3 + [("latin", 0.5)]


def test_pruned_model_fits_size_limit_and_predicts_correctly(spark):
    rng = random.Random(1)
    alphabets = {"latin": "abcde", "cyrillic": "жзикл"}
    rows = [
        (i, " ".join(random_words(rng, 80, alphabets[lang])), lang)
        for i in range(30)
        for lang in alphabets
    ]
    pruned_model = language_id.train(table(spark, rows, SCHEMA), max_bytes=20_000)
    arrays = [
        pruned_model.words,
        pruned_model.word_costs,
        *(array for pair in pruned_model.grams.values() for array in pair),
    ]
    assert 0 < sum(array.nbytes for array in arrays) <= 20_000
    assert [
        language
        for language, _ in predict_languages(
            spark, pruned_model, ["eddabce", "ллкизжз"]
        )
    ] == list(alphabets)


def test_filter_preserves_all_columns(spark, model):
    documents_df = table(
        spark,
        [*[(1, "abc ade")] * 2, (2, "жик кил"), (3, None), (4, "42"), (5, "漢字")],
    )
    filtered_df = language_id.filter_by_language(
        documents_df, model, min_score=0.6, languages=["latin"]
    )
    assert filtered_df.columns == documents_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (1,)])


def test_filter_drops_language_absent_from_training_data(spark, model):
    rng = random.Random(2)
    known_lang_text = " ".join(random_words(rng, 200, "abcde"))
    unknown_lang_text = " ".join(random_words(rng, 200, "aemnoprstuvw"))
    assert predict_languages(spark, model, [unknown_lang_text])[0][1] > 0.9
    documents_df = table(
        spark,
        [
            (1, known_lang_text),
            (2, unknown_lang_text),
            (3, f"{known_lang_text} {unknown_lang_text}"),
            (4, "漢字 " * 50),
            (5, "amor"),
        ],
    )
    assert_rows_equal(
        language_id.filter_by_language(documents_df, model).select("doc_id"),
        [(1,), (3,), (5,)],
    )


def test_filter_keeps_language_with_sparse_long_ngrams(spark):
    rng = random.Random(3)
    cjk_chars = "".join(map(chr, range(0x4E00, 0x5600)))
    rows = [
        (i, " ".join(random_words(rng, 50, cjk_chars)), "signs" if i < 20 else None)
        for i in range(25)
    ]
    documents_df = table(spark, rows, SCHEMA)
    assert (
        language_id.filter_by_language(
            documents_df, language_id.train(documents_df)
        ).count()
        == 25
    )


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    assert predict_languages(
        spark, language_id.train(table(spark, [], SCHEMA)), ["words"]
    ) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []
