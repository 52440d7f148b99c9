"""Test language identification on synthetic languages, where related languages differ by only a few syllables."""

import pytest

from sliceworks.llm.language import LanguageModel, fit_language_model
from tests.llm.corpus import (
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

SCHEMA = "doc_id bigint, text string, lang string"
NORTH = ["sk", "ul", "ver", "and", "ig", "tor"]
SOUTH = ["la", "mi", "que", "ro", "bel", "ta"]
LANGUAGES = {
    "da": [*NORTH, "øj", "æd"],
    "sv": [*NORTH, "ök", "ä"],
    "nb": [*NORTH, "øy", "kj"],
    "es": [*SOUTH, "ñe", "ción"],
    "pt": [*SOUTH, "ão", "nh"],
    "other": ["漢", "字", "語"],
}


def make_language_samples(seeds, n_words):
    pairs = ((seed, lang) for seed in seeds for lang in LANGUAGES)
    return [
        (doc_id, generate_text(seed, n_words, LANGUAGES[lang]), lang)
        for doc_id, (seed, lang) in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def model():
    majority_class_rows = [
        (1000 + n, generate_text(n, 40, LANGUAGES["da"]), "da") for n in range(600)
    ]
    invalid_rows = [
        (-1, None, "xx"),
        (-2, "123", "xx"),
        (-3, "text", None),
        (None, "text", "xx"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(
                SCHEMA,
                make_language_samples(range(30), 40)
                + majority_class_rows
                + invalid_rows,
            )
        ),
        rows_per_class=50,
    )


def test_distinguishes_related_languages_in_unseen_texts(model):
    assert (
        model.families == [["da", "nb", "sv"], ["es", "pt"], ["other"]]
        and len(model.weights) == 3 + 3 + 1
    )
    rows = model.predict(
        make_df(SCHEMA, make_language_samples(range(5000, 5050), 20)), ["lang"]
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)
    assert all(0 < row.score < 1 for row in rows)


def test_long_text_is_not_truncated(model):
    text = generate_text(1, 20_000, LANGUAGES["es"]) + generate_text(
        2, 200_000, LANGUAGES["sv"]
    )
    assert model.predict(documents([text])).first().lang_pred == "sv"


def test_texts_without_letters_are_undetermined(model):
    assert_rows_equal(
        model.predict(documents([None, "", " 12 !? 😀"])),
        [(doc_id, "und", 0.0) for doc_id in range(3)],
    )


def test_prediction_is_independent_of_other_rows_and_columns(model):
    text = generate_text(7, 9, LANGUAGES["pt"])
    batch_predictions_df = model.predict(
        make_docs_with_edge_case_ids(text, "skul").coalesce(1), ["doc_id", "Score"]
    ).filter("doc_id = 1")
    assert (
        batch_predictions_df.collect()
        == model.predict(documents([text], [1])).collect() * 2
    )


def test_fit_handles_single_language_and_empty_input():
    assert (
        fit_language_model(documents(["some words"]))
        .predict(documents(["any"]))
        .first()
        .lang_pred
        == "en"
    )
    untrained_model = fit_language_model(documents([]))
    assert_rows_equal(untrained_model.predict(documents(["any"])), [(0, "und", 0.0)])
    assert untrained_model.predict(documents([])).isEmpty()


def test_save_and_load_preserves_predictions(spark, model, work):
    model.save(spark, work)
    docs = make_df(SCHEMA, make_language_samples(range(3), 20))
    assert (
        LanguageModel.load(spark, work).predict(docs).collect()
        == model.predict(docs).collect()
    )
