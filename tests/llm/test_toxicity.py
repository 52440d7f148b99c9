"""Tests for toxicity feature extraction and scoring. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sliceworks.llm.lexicon import Lexicon, fit_lexicons
from sliceworks.llm.toxicity import (
    ToxicityModel,
    extract_dense_features,
    fit_toxicity_model,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorpish", "blorper", "quaxhead", "snivet"]


def text_of(n):
    """Generate the text for document ``n``. Every fourth document is toxic."""
    rng = random.Random(n)
    words = generate_text(n, 20 + n % 50).split()
    for insult in rng.choices(INSULTS, k=3 * (n % 4 == 0)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (1, None),
        (None, 1),
        (4, 1),
        (9999, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(documents(map(text_of, range(400)))),
        make_df(LABEL_SCHEMA, labels),
        max_rows=300,
    )


def score_texts(model, texts):
    return [row.score for row in sorted(model.score(documents(texts)).collect())]


def test_dense_features_match_expected_values():
    lexicon = Lexicon(pa.array(["snivet ", "blorp"]), np.array([0.95, 0.6]))
    texts = ["YOU utter sn1vet!!", "Blorpish blorpish snivets", "you", ""]
    features = {
        name: values.tolist()
        for name, values in extract_dense_features(pa.array(texts), lexicon).items()
    }
    assert features["top_strength"] == [0.95, 0.6, 0, 0]
    assert features["lexicon_density_0.55"] == [1 / 3, 2 / 3, 0, 0] and features[
        "lexicon_words_0.55"
    ] == [1, 2, 0, 0]
    assert (
        features["lexicon_density_0.9"]
        == features["obfuscation_rate"]
        == [1 / 3, 0, 0, 0]
    )
    assert features["second_person_proximity"] == [0.95 / 2, 0, 0, 0]
    assert features["capital_rate"] == [3 / 18, 1 / 25, 0, 0] and features[
        "punctuation_rate"
    ] == [2 / 18, 0, 0, 0]


def test_common_insults_are_detected_with_empty_lexicon():
    empty_lexicon = Lexicon(pa.array([], pa.string()), np.empty(0))
    features = extract_dense_features(
        pa.array(["you 1DIOTS, you idiots", "du Trottel", "an oxymoron", ""]),
        empty_lexicon,
    )
    assert features["insult_density"].tolist() == [0.5, 0.5, 0, 0] and features[
        "insult_words"
    ].tolist() == [2, 1, 0, 0]
    assert features["second_person_proximity"].tolist() == [1, 1, 0, 0]


def test_out_of_fold_lexicons_exclude_held_out_fold():
    rows = [("rare common", 1, 0)] * 9 + [("common", 0, 0), ("common", 0, 1)] * 45
    full_lexicon, out_of_fold_lexicons = fit_lexicons(
        make_df("text string, label int, fold int", rows), 2
    )
    in_lexicon = [
        (lexicon.strength_of(pa.array(["rare", "common"])) > 0).tolist()
        for lexicon in (full_lexicon, *out_of_fold_lexicons)
    ]
    assert in_lexicon == [[True, False], [False, False], [True, False]]


def test_classifies_unseen_documents(model):
    scores = score_texts(model, map(text_of, range(1000, 1200)))
    assert [score >= 0.5 for score in scores] == [n % 4 == 0 for n in range(200)]


def test_detects_obfuscation_unseen_suffixes_and_insults_at_end_of_long_text(model):
    texts = [
        f"{generate_text(1, 30)} SN1VET qu@xhead!!",
        f"{generate_text(2, 30)} blorpedly",
        f"{LONG_TEXT} {' '.join(INSULTS)}",
    ]
    assert min(score_texts(model, texts)) >= 0.5


def test_scores_edge_case_rows_and_empty_input(model):
    assert all(0 <= score < 0.5 for score in score_texts(model, EDGE_CASE_TEXTS))
    scored_df = model.score(
        make_docs_with_edge_case_ids(text_of(0), text_of(1)),
        ["doc_id", "features", "Score"],
    )
    assert_rows_equal(
        scored_df,
        [(1, "extra", 1.0)] * 2 + [(2, "extra", 0.0)] * 2 + [(None, "extra", 0.0)],
    )
    assert model.score(documents([])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(labels, score):
    assert score_texts(
        fit_toxicity_model(documents(["some text"]), make_df(LABEL_SCHEMA, labels)),
        ["other"],
    ) == [score]


def test_fits_with_only_two_labeled_rows():
    minimal_model = fit_toxicity_model(
        documents(["", "SHOUT!!"]), make_df(LABEL_SCHEMA, [(0, 0), (1, 1)])
    )
    assert score_texts(minimal_model, ["", "SHOUT!!"]) == [0, 1]


def test_save_and_load_preserves_scores(spark, model, work):
    texts = [*EDGE_CASE_TEXTS, *map(text_of, range(1000, 1020))]
    for name, fitted_model in {"trees": model, "constant": ToxicityModel(1)}.items():
        fitted_model.save(spark, f"{work}/{name}")
        assert score_texts(
            ToxicityModel.load(spark, f"{work}/{name}"), texts
        ) == score_texts(fitted_model, texts)
