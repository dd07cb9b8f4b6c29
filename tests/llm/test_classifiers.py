import random

import numpy as np
import pyarrow as pa
import pytest

from histmart.llm.calibration import Calibration
from histmart.llm.quality_classifier import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
)
from histmart.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic placeholders for insults.
_INSULTS = ["grox", "zibble", "quaxhead", "wumphish", "yurk"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def add_insults(rng, text):
    words = text.split()
    for insult in rng.sample(_INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def degrade_text(rng, text):
    words = text.split()
    return rng.choice(
        [text.upper(), " | ".join(words), " ".join(words[:3] * 40), "$$$ ".join(words)]
    )


def fit_classifier(spark, fit, texts, targets):
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "id", "label", "fold", "statistics"
    )
    return fit(docs, labels(spark, list(enumerate(targets))), "label")


def scores(spark, model, texts):
    scored = model.score(
        with_conflicting_columns(documents(spark, enumerate(texts)), "score")
    )
    return np.array([row.score for row in scored.orderBy("doc_id").collect()])


def test_detects_toxic_passages_in_unseen_texts_of_any_length(spark):
    rng = random.Random(0)
    clean_train = [generate_prose(rng, rng.randint(20, 300)) for _ in range(400)]
    # A heavily duplicated toxic text must not make its benign words score as toxic.
    duplicated_text = generate_prose(rng, 200)
    toxic_train = [
        add_insults(rng, generate_prose(rng, rng.randint(20, 200))) for _ in range(60)
    ] + [add_insults(rng, duplicated_text)] * 300
    model = fit_classifier(
        spark, fit_toxicity_model, clean_train + toxic_train, [0] * 400 + [1] * 360
    )

    clean_test = [generate_prose(rng, size) for size in (5, 50, 150) * 20] + [
        duplicated_text,
        generate_prose(rng, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    assert scores(spark, model, clean_test).max() < 0.3
    toxic_test = [add_insults(rng, text) for text in clean_test[:60]] + [
        clean_test[61] + " GROX, Zibble! yurk."
    ]
    assert scores(spark, model, toxic_test).min() >= 0.7


def test_quality_model_generalises_to_unseen_texts(spark):
    rng = random.Random(1)
    targets = [int(rng.random() < 0.8) for _ in range(700)]
    texts = [
        text if target else degrade_text(rng, text)
        for target in targets
        for text in [generate_prose(rng, rng.randint(20, 400))]
    ]
    model = fit_classifier(spark, fit_quality_model, texts[:500], targets[:500])
    assert np.mean((scores(spark, model, texts[500:]) >= 0.5) == targets[500:]) >= 0.98
    edge_scores = scores(spark, model, [*EDGE_CASE_TEXTS, generate_prose(rng, 200_000)])
    assert (
        edge_scores[0] == edge_scores[1]
        and 0 <= edge_scores.min()
        and edge_scores.max() <= 1
        and edge_scores[-1] >= 0.3
    )

    features = model.features(
        compute_document_statistics(pa.array(texts[:500]).cast(pa.binary()))
    )
    assert features.T @ (
        features @ model.weights - targets[:500]
    ) + 0.1 * model.weights == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_handles_single_class_and_empty_training_sets(spark, fit):
    docs = documents(
        spark,
        [
            (1, "some text"),
            (1, "some text"),
            (2, None),
            (3, "torn"),
            (4, "odd"),
            (None, "no id"),
        ],
    )
    model = fit(
        docs,
        labels(
            spark,
            [(1, 1), (1, 1), (2, 1), (3, 0), (3, 1), (4, None), (4, 7), (None, 0)],
        ),
        "label",
    )
    assert [row.score for row in model.score(docs).collect()] == [1.0] * 6
    assert model.score(docs.limit(0)).collect() == []
    assert set(
        scores(spark, fit(docs.limit(0), labels(spark, []), "label"), EDGE_CASE_TEXTS)
    ) == {0.5}


def test_document_statistics_are_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS * 2]).cast(pa.binary())
    unbatched_stats = [
        compute_document_statistics(texts[index : index + 1])[0]
        for index in range(len(texts))
    ]
    assert compute_document_statistics(texts) == pytest.approx(
        np.array(unbatched_stats)
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        points.min(axis=0), points.max(axis=0), rng.normal(size=(3, 20_000))
    )(points)[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


def test_calibration_pools_non_monotonic_bins():
    calibration = Calibration.fit([(3, 10, 2), (0, 10, 0), (1, 10, 6), (5, 10, 10)])
    assert calibration(np.array([-9, 0.5, 1, 3, 4, 9])) == pytest.approx(
        [0, 0.2, 0.4, 0.4, 0.7, 1]
    )
