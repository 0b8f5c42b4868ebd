"""Tests for the byte network: parity with a naive convolution, gradients and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tallymill.core.literals import create_literal_df
from tallymill.llm.byte_network import (
    KERNEL_BYTES,
    PADDING,
    STRIDE,
    ByteNetwork,
    Chunks,
)
from tallymill.llm.quality import fit_quality_model, predict_quality
from tallymill.llm.queries import document_quality
from tallymill.llm.support.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples
from tests.support.tables import read_rows

TEXTS = ["", "é", "x" * STRIDE, "y" * (STRIDE + 1), generate_text(1, 60)]


def chunk_texts(texts):
    return Chunks.cover(Ragged.from_bytes(pa.array(texts)))


def generate_low_quality_text(seed, num_words):
    """Generate synthetic text degraded with uppercasing and symbol noise."""
    return generate_text(seed, num_words).upper().replace(" ", "$$ ")


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    template = ByteNetwork.untrained(0, embedding=3, filters=4, hidden=5)
    return ByteNetwork(*(rng.normal(0, 0.4, layer.shape) for layer in template))


def compute_reference_probability(network, text):
    content, logits, sizes = text.encode(), [], []
    for start in range(0, max(len(content), 1), STRIDE):
        windows = [content[i : i + KERNEL_BYTES] for i in range(start, start + STRIDE)]
        padded = [
            list(window.ljust(KERNEL_BYTES, bytes([PADDING]))) for window in windows
        ]
        pooled = np.max(
            [network.embeddings[window].ravel() @ network.filters for window in padded],
            0,
        )
        hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
        logits.append(hidden @ network.output + network.output_bias[0])
        sizes.append(max(len(content[start : start + STRIDE]), 1))
    return 1 / (1 + np.exp(-np.average(logits, weights=sizes)))


def test_batch_scores_match_reference_convolution(network):
    expected = [compute_reference_probability(network, text) for text in TEXTS]
    assert network.probabilities(chunk_texts(TEXTS * 9)) == pytest.approx(expected * 9)


def test_gradient_matches_finite_differences(network):
    chunks = chunk_texts(TEXTS)
    labels = np.array([0, 1, 1, 0, 1])
    rng = np.random.default_rng(1)

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(np.abs(1 - labels - perturbed.probabilities(chunks))).mean()

    for name, gradient in network.gradient(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        expected = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(expected, rel=1e-4, abs=0), name


def test_training_chunks_span_the_whole_text():
    chunks = chunk_texts(["".join(letter * STRIDE for letter in "abcdefghi"), "z"])
    assert bytes(chunks.spaced(np.arange(2), 3).content[:, 0]) == b"behz"


def scores(spark, network, texts):
    docs = with_conflicting_columns(documents(spark, texts))
    return [
        score
        for _, score in sorted(
            collect_tuples(docs.select("doc_id", predict_quality(spark, network)))
        )
    ]


def test_fitted_model_is_deterministic_and_scores_long_and_edge_case_texts(spark):
    rows = [
        (i, generate_text(i, 30) if i % 2 else generate_low_quality_text(i, 30))
        for i in range(40)
    ]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (40, None)])
    label_rows = [
        *((i, i % 2) for i in range(41)),
        (1, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (99, 0),
    ]
    labels = create_literal_df(spark, label_rows, "doc_id bigint, quality int")
    model, refitted_model = (
        fit_quality_model(
            df, with_conflicting_columns(labels), max_documents=30, steps=60
        )
        for df in (with_conflicting_columns(docs), docs.repartition(7))
    )
    assert all(map(np.array_equal, model, refitted_model))

    prefix = generate_text(50, 2_000)
    texts = [
        prefix,
        generate_low_quality_text(51, 30),
        f"{prefix} {generate_low_quality_text(52, 20_000)}",
        *EDGE_CASE_TEXTS,
    ]
    good_score, bad_score, bad_suffix_score, null_score, empty_score, *other_scores = (
        scores(spark, model, texts)
    )
    assert good_score > 0.9 and bad_score < 0.1 and bad_suffix_score < 0.1
    assert null_score == pytest.approx(empty_score) and all(
        0 <= score <= 1 for score in [empty_score, *other_scores]
    )


def test_scores_default_to_one_half_without_labels(spark):
    labels = create_literal_df(spark, [], "doc_id bigint, quality int")
    untrained_model = fit_quality_model(documents(spark, []), labels)
    assert scores(spark, untrained_model, ["words", None]) == [0.5, 0.5]
    assert scores(spark, untrained_model, []) == []


def test_held_out_accuracy_for_both_labels(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_folder, "labels")
    }
    predictions = document_quality(spark, sample_folder).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    for label in (0, 1):
        class_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.9
