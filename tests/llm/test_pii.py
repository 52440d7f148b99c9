"""Test PII regex matching, the skip-chain CRF and masking. All addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sliceworks.llm.pii import (
    detect_pii,
    fit_tagger,
    load_tagger,
    mask_pii,
    build_prior_crf,
    save_tagger,
)
from sliceworks.llm.pii_patterns import find_pattern_spans
from sliceworks.llm.skip_chain import TokenGraph, SkipChainCRF
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal

CARD_NUMBER = "4111 1111 1111 1111"


def reference_regex_search(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def field():
    rng = random.Random(1)

    def generate_snippet(n):
        a = rng.randrange(100, 256)
        b = rng.randrange(100, 256)
        c = rng.randrange(1000, 9999)
        pii_values = [
            f"{generate_text(n, 1)}.{a}@mail.example",
            f"10.0.{a}.{b}",
            f"+1 ({a}) 555-{c}",
        ]
        return [*pii_values, f"in {c}", f"{a} of 2.0"][n % 5]

    return fit_tagger(
        documents(
            f"{generate_text(n, 9)} {generate_snippet(n)} {generate_text(-n, 9)}"
            for n in range(300)
        )
    )


def detect_pii_spans(texts, crf):
    rows = sorted(detect_pii(documents(texts), crf).collect())
    return [
        [(s.kind, text[s.start : s.end], s.by_pattern) for s in row.spans]
        for row, text in zip(rows, texts)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- (é0", "b.c", "255", "256.", "1.2.", "555-0100", CARD_NUMBER]
        ),
        max_size=14,
    )
)
def test_linear_time_patterns_match_reference_regexes(parts):
    assert [
        span[:3] for span in find_pattern_spans("".join(parts))
    ] == reference_regex_search("".join(parts))


def test_long_non_matching_input_takes_linear_time():
    assert find_pattern_spans(f"{'a' * 10**6} @ {'9' * 10**6}.1.2.3") == []


def make_small_crf(n_skips):
    rng = np.random.default_rng(4)
    skip_edges = np.array([[0, 3], [2, 4]][:n_skips])
    graph = TokenGraph(
        rng.integers(0, 6, (5, 2)),
        np.array([0, 2, 0, 0, 0]),
        np.array([[0, 1], [1, 2], [3, 4]]),
        skip_edges,
    )
    return (
        SkipChainCRF(
            *(rng.normal(0, 0.5, shape) for shape in [(6, 3), (3, 3), (3, 3)])
        ),
        graph,
    )


def enumerate_labelling_probabilities(crf, graph):
    """Return every possible labelling and its probability, computed by brute force."""
    labellings = np.array(list(product(range(3), repeat=5)))
    scores = (
        crf.feature_weights[graph.features]
        .sum(axis=1)[np.arange(5), labellings]
        .sum(axis=1)
    )
    for weights, edges in [
        (crf.chain_weights, graph.chain),
        (crf.skip_weights, graph.skips),
    ]:
        scores += weights[labellings[:, edges[:, 0]], labellings[:, edges[:, 1]]].sum(
            axis=1
        )
    return labellings, np.exp(scores) / np.exp(scores).sum()


@pytest.mark.parametrize(
    ("n_skips", "known", "tolerance"),
    [(1, 2, 1e-3), (2, 0, 0.02)],
    ids=["tree", "loop"],
)
def test_message_passing_agrees_with_enumeration(n_skips, known, tolerance):
    crf, graph = make_small_crf(n_skips)
    graph.labels[1] = known
    labellings, probabilities = enumerate_labelling_probabilities(crf, graph)
    probabilities *= labellings[:, 1] == known if known else 1
    exact_marginals = (
        np.array([np.bincount(labels, probabilities) for labels in labellings.T])
        / probabilities.sum()
    )
    assert crf.marginals(graph) == pytest.approx(exact_marginals, abs=tolerance)


def test_gradients_match_finite_differences():
    crf, graph = make_small_crf(1)

    def compute_log_likelihood():
        labellings, probabilities = enumerate_labelling_probabilities(crf, graph)
        return np.log(probabilities[(labellings == graph.labels).all(axis=1)].sum())

    for weights, gradient in zip(vars(crf).values(), crf.gradients(graph)):
        for index in np.ndindex(weights.shape):
            baseline = compute_log_likelihood()
            weights[index] += 1e-7
            assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_regex_labels_propagate_to_distant_mentions(field):
    filler = generate_text(3, 500)
    texts = [
        f"ask for 2025550199 {filler} call +1 (202) 555-0199 {filler} or 555.0199 again",
        f"write to ortwin@mail.example {filler} says Ortwin today",
        f"ask for 2025550199 {filler} says Ortwin in 2019 on page 123",
    ]
    assert detect_pii_spans(texts, field) == [
        [
            ("phone", "2025550199", False),
            ("phone", "+1 (202) 555-0199", True),
            ("phone", "555.0199", False),
        ],
        [("email", "ortwin@mail.example", True), ("email", "Ortwin", False)],
        [],
    ]


def test_distant_mentions_are_missed_without_skip_edges(field):
    linear_chain_crf = SkipChainCRF(
        field.feature_weights, field.chain_weights, 0 * field.skip_weights
    )
    assert [
        len(spans)
        for spans in detect_pii_spans(
            ["ortwin@mail.example or so says Ortwin"], linear_chain_crf
        )
    ] == [1]


def test_edge_case_texts_have_no_spans_and_long_text_is_fully_scanned(field):
    expected = [[]] * (len(EDGE_CASE_TEXTS) + 1) + [
        [("ip", "10.0.0.1", True), ("card", CARD_NUMBER, True)]
    ]
    assert (
        detect_pii_spans(
            [*EDGE_CASE_TEXTS, "@", f"😀 {LONG_TEXT} {CARD_NUMBER}, 10.0.0.1"], field
        )
        == expected
    )


def test_masking_merges_overlapping_spans_and_preserves_other_data(field):
    docs = make_docs_with_edge_case_ids(
        "é 10.0.0.1@mail.example, +49 30 901820!", "nothing in 2019"
    )
    masked_df = mask_pii(docs, field)
    assert masked_df.columns == docs.columns
    assert_rows_equal(
        masked_df.filter("doc_id = 1").select("text", "n_chars"),
        [("é [EMAIL], [PHONE]!", 19)] * 2,
    )
    other_docs_filter = "doc_id IS DISTINCT FROM 1"
    assert_rows_equal(
        masked_df.filter(other_docs_filter),
        map(tuple, docs.filter(other_docs_filter).collect()),
    )


def test_fit_on_empty_input_keeps_prior_weights():
    untrained_crf = fit_tagger(documents([]))
    assert (untrained_crf.skip_weights == build_prior_crf().skip_weights).all()
    assert mask_pii(documents([]), untrained_crf).isEmpty()


def test_save_and_load_preserves_weights(spark, field, work):
    save_tagger(spark, field, work)
    np.testing.assert_equal(vars(load_tagger(spark, work)), vars(field))
