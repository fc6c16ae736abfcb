"""Tests for the factorization machine, using explicit pairwise sums and held-out accuracy."""

import itertools

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    rows_of,
    with_conflicting_columns,
)
from understory.functions.batches import small_frame
from understory.llm import quality
from understory.llm.factorization import predict_probabilities
from understory.llm.quality import QualitySettings, train_quality_model
from understory.llm.text_features import SparseRows


def labels(spark, rows):
    return small_frame(spark, rows, "doc_id long, quality int")


def corrupt_text(text, variant):
    """Return a corrupted copy of ``text`` to use as a synthetic low-quality example."""
    words = text.split()
    return ["$$$ ".join(words), text.upper(), " ".join(words[:2] * 30)][variant % 3]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.3, (9, 4))
    values = rng.normal(size=7)
    features = np.array([0, 3, 4, 8, 2, 1, 5])
    expected = []
    for row in (slice(0, 4), slice(4, 5), slice(5, 7)):
        terms = parameters[features[row]] * values[row, None]
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in itertools.combinations(terms, 2)
        )
        expected.append(1 / (1 + np.exp(-terms[:, 0].sum() - pairwise_sum)))
    rows = SparseRows(features, values, np.array([0, 4, 5, 7]))
    assert predict_probabilities(parameters, rows) == pytest.approx(expected)


def test_sharded_training_rejects_held_out_low_quality_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_VALUES", 8_000)
    texts = [random_text(seed, 20 + seed % 90) for seed in range(400)]
    rows = [
        (n, text if n % 4 else corrupt_text(text, n)) for n, text in enumerate(texts)
    ]
    docs = make_documents_df(spark, rows)
    model = train_quality_model(
        docs, labels(spark, [(n, int(n % 4 > 0)) for n in range(280)])
    )
    accepted = collect_by_id(model.keep_good(docs.where("doc_id >= 280")))
    assert len(accepted.keys() ^ {n for n in range(280, 400) if n % 4}) <= 3


def test_learns_nonlinear_feature_interaction(spark):
    rows = [
        (n, random_text(n, 30).upper() if n % 2 else random_text(n, 30))
        for n in range(300)
    ]
    docs = make_documents_df(spark, rows).selectExpr("*", "doc_id DIV 2 % 2 AS site")
    true_labels = {n: (n + n // 2) % 2 for n in range(300)}
    train_labels = labels(spark, list(true_labels.items())[:200])
    scored = collect_by_id(
        train_quality_model(
            docs, train_labels, QualitySettings(metadata=["site"])
        ).score(docs)
    )
    assert (
        np.mean(
            [(scored[n]["score"] >= 0.5) == true_labels[n] for n in range(200, 300)]
        )
        >= 0.95
    )


def test_handles_edge_case_texts_labels_and_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(1, 90_000)),
        (4, "same"),
        (4, "same"),
        (None, "same"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    train_labels = labels(
        spark, [(1, 0), (3, 1), (3, 1), (4, 0), (4, 1), (2, None), (None, 1), (9, 7)]
    )
    scored = rows_of(train_quality_model(docs, train_labels).score(docs))
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == len(rows) and list(scored[0]) == docs.columns
    assert (
        0 <= scores[1] == scores[2] < 0.5 < scores[3] <= 1 and scores[4] == scores[None]
    )


def test_keeps_all_documents_without_labels(spark):
    docs = make_documents_df(spark, [(1, "text"), (2, None)])
    model = train_quality_model(docs, labels(spark, []))
    assert model.keep_good(docs).count() == 2
    assert rows_of(model.score(make_documents_df(spark, []))) == []
