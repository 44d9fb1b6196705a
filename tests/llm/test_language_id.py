"""Language identification tests using synthetic languages, each with its own alphabet."""

import numpy as np

from lakesmelt.llm import queries
from lakesmelt.llm.language_id import identify_language, train_language_model
from tests.llm.support import documents, collect_ordered_by_id, generate_text
from tests.support import assert_rows_equal, frame, sample_dir

ALPHABETS = {
    "da": "aeknrstø",
    "sv": "aeknrstö",
    "nl": "aeknrstj",
    "ru": "абвгдеж",
    "xx": "漢字語文",
}
DOCUMENT_SCHEMA = "doc_id long, lang string, text string"


def make_labelled_documents(spark, languages):
    rows = [
        (n, lang, generate_text(n, 30, ALPHABETS[lang]))
        for lang in languages
        for n in range(40)
    ]
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        *rows,
        (None, None, "unlabelled"),
        (1, "zz", None),
        (2, "zz", "1"),
    )


def test_distinguishes_similar_languages_within_family(spark):
    model = train_language_model(
        make_labelled_documents(spark, ALPHABETS), max_class_rows=30
    )
    assert model.families == [["da", "nl", "sv"], ["ru"], ["xx"]]
    texts = [
        generate_text(100 + seed, 25, alphabet)
        for alphabet in ALPHABETS.values()
        for seed in range(5)
    ]
    result = identify_language(documents(spark, texts), model)
    assert collect_ordered_by_id(result, "language") == [
        lang for lang in ALPHABETS for _ in range(5)
    ]
    assert all(
        0.5 < score <= 1 for score in collect_ordered_by_id(result, "language_score")
    )

    retrained = train_language_model(
        make_labelled_documents(spark, ALPHABETS).repartition(7), max_class_rows=30
    )
    assert np.array_equal(
        retrained.within_families[0].weights, model.within_families[0].weights
    )


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark):
    model = train_language_model(make_labelled_documents(spark, ["da", "ru"]))
    mixed_text = f"{generate_text(1, 2_000, ALPHABETS['da'])} {generate_text(2, 20_000, ALPHABETS['ru'])}"
    result = identify_language(
        documents(spark, [mixed_text, None, "", "12 ² !"]), model
    )
    assert collect_ordered_by_id(result, "language") == ["ru", "und", "und", "und"]


def test_training_handles_zero_or_one_language(spark):
    for languages, expected in ((["da"], ("da", 1.0)), ([], ("und", 0.0))):
        model = train_language_model(make_labelled_documents(spark, languages))
        result = identify_language(documents(spark, ["text"]), model)
        assert_rows_equal(result.select("language", "language_score"), [expected])


def test_accuracy_on_held_out_documents(spark):
    folder = sample_dir("sf0.01")
    labels_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.languages(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
