"""Tests for the toxicity model's gradients, windowing and accuracy. The insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm.gru import PADDING, GruNetwork
from loadwright.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import create_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text

INSULTS = ["grobnik", "snarfle", "zütcher"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text(number: int) -> str:
    words = random_text(number, 20 + number % 150, 800).split()
    if number % 4 == 0:
        words[number % len(words)] = INSULTS[number % 3]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*map(text, range(600)), *EDGE_CASE_TEXTS])
    labels = [(n, int(n % 4 == 0)) for n in range(600)] * 2 + [
        (None, 1),
        (1, None),
        (600, 1),
        (601, 0),
        (10**6, 1),
    ]
    return fit_toxicity(docs, create_df(spark, LABEL_SCHEMA, labels))


@pytest.fixture
def network() -> GruNetwork:
    rng = np.random.default_rng(0)
    return GruNetwork(
        *(
            rng.normal(0, 0.6, weights.shape)
            for weights in GruNetwork.initial(3, 2, rng)
        )
    )


def test_gradients_match_finite_differences(network):
    vectors = np.random.default_rng(1).normal(size=(6, 3))
    labels = np.array([1.0, 0.0])
    windows = np.array([[0, 1, 2, 3], [4, 5, PADDING, PADDING]]).T
    d_network, d_inputs = network.gradients(vectors, windows, labels)

    def compute_loss() -> float:
        logits = network.logits(vectors, windows)
        return (np.logaddexp(0, logits) - labels * logits).sum()

    d_vectors = d_inputs.transpose(1, 0, 2)[windows.T != PADDING]
    for values, gradient in [*zip(network, d_network), (vectors, d_vectors)]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_logits_depend_on_word_order_and_ignore_padding(network):
    vectors = np.random.default_rng(1).normal(size=(3, 3))
    baseline, swapped = network.logits(vectors, np.array([[0, 1, 2], [1, 0, 2]]).T)
    assert network.logits(
        vectors, np.array([[0, 1, 2, PADDING, PADDING]]).T
    ) == pytest.approx(baseline)
    assert swapped != pytest.approx(baseline)


def test_classifies_unseen_texts_correctly(spark, model):
    scores = score_toxicity(
        documents(spark, list(map(text, range(1000, 1400)))), model
    ).collect()
    assert [row.toxicity >= 0.5 for row in scores] == [n % 4 == 0 for n in range(400)]


def test_detects_insult_regardless_of_position_and_text_length(model):
    words = random_text("clean", 101, 800).split()
    texts = [" ".join([*words[:i], "GROBNIK!", *words[i:]]) for i in range(102)]
    long_text = random_text("long", 120_000, 800)
    *toxic_scores, clean_score = model.scores(
        pa.array([*texts, f"{long_text} snarfle", long_text])
    )
    assert min(toxic_scores) >= 0.5 > clean_score


def test_scores_edge_cases_and_overwrites_existing_toxicity_column(spark, model):
    docs = create_df(
        spark,
        "text string, toxicity string",
        [(text, "old") for text in EDGE_CASE_TEXTS],
    )
    scores = [row.toxicity for row in score_toxicity(docs, model).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] == pytest.approx(scores[4])
        and all(0 <= s < 0.5 for s in scores)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    untrained = fit_toxicity(documents(spark, []), create_df(spark, LABEL_SCHEMA, []))
    assert untrained.scores(pa.array(["grobnik", text(1)])).max() < 0.5
