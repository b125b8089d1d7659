import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from crosswake.llm import quality, queries
from crosswake.llm.statistics import STATISTICS
from crosswake.llm.toxicity import Training, drop_toxic, fit_toxicity
from tests.compare import sample_folder
from tests.llm.corpus import (
    assert_keeps_columns,
    make_documents_df,
    make_text,
    read_sample_rows,
)

# Synthetic insults.
INSULTS = ["zorxwhack", "quyzzjerch"]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (900, None),
    (901, ""),
    (902, "twice"),
    (902, "twice"),
]
EDGE_CASE_LABELS = [(None, 1), (900, 0), (901, None), (902, 0), (902, 0), (999, 1)]
QUERIES = {
    "quality": (queries.quality_scores, 5, 0),
    "toxic": (queries.toxicity_scores, 4, 2),
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").withColumn(
        "text", lit("own")
    )


def score_toxicity(spark, model, *texts):
    return [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(model.score())
        .collect()
    ]


def score_quality(spark, model, *texts):
    stats_df = quality.compute_document_statistics(
        make_documents_df(spark, enumerate(texts))
    )
    return [row[0] for row in stats_df.select(model.score()).collect()]


def test_toxicity_is_detected_in_misspellings_and_at_end_of_long_texts(scattered):
    rows = [
        (n, f"{make_text(40, n)} {INSULTS[n % 2] * (n % 5 == 0)}") for n in range(400)
    ]
    labels_df = make_labels_df(
        scattered, [(n, int(n % 5 == 0)) for n in range(400)] + EDGE_CASE_LABELS
    )
    documents_df = make_documents_df(scattered, rows + EDGE_CASE_ROWS)
    model = fit_toxicity(documents_df, labels_df, Training(max_documents_per_class=100))

    clean = make_text(30, "unseen")
    long_text = make_text(50_000, "long")
    toxic = [
        f"{clean} ZORXWHAK!",
        f"quyzzj3rch {clean} qquyzzjerchs",
        long_text + " zorxwhack" * 2000,
    ]
    assert min(score_toxicity(scattered, model, *toxic)) > 0.5
    assert max(score_toxicity(scattered, model, clean, long_text, "", None, "!!")) < 0.1
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.count() == 320 + len(EDGE_CASE_ROWS)
    assert_keeps_columns(filtered_df, documents_df)


def test_words_seen_only_in_clean_texts_do_not_mask_toxicity(spark):
    suffixes = [INSULTS[0] if n % 5 == 0 else "kindregards" for n in range(200)]
    documents_df = make_documents_df(
        spark,
        [(n, f"{make_text(40, n)} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    model = fit_toxicity(
        documents_df, make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    padded = f"{make_text(30, 'unseen')} {INSULTS[0]}" + " kindregards" * 5
    assert score_toxicity(spark, model, padded)[0] > 0.5


def test_toxicity_model_learns_hundreds_of_distinct_insults(spark):
    rng = random.Random(0)
    # Generate synthetic insults from random letters.
    insults = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(400)]
    rows = [
        (n, f"{make_text(25, n)} {insults[n // 2 % 400] * (n % 2)}")
        for n in range(12_000)
    ]
    model = fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, n % 2) for n, _ in rows]),
    )

    clean = [make_text(25, f"unseen{n}") for n in range(400)]
    toxic = [f"{text} {insult}" for text, insult in zip(clean, insults)]
    n_false_negatives = sum(
        score < 0.3 for score in score_toxicity(spark, model, *toxic)
    )
    n_false_positives = sum(
        score >= 0.3 for score in score_toxicity(spark, model, *clean)
    )
    assert n_false_negatives == 0 and n_false_positives <= 4


def test_distributed_training_matches_local_training(spark):
    documents_df = make_documents_df(
        spark, [(n, f"{make_text(40, n)} {INSULTS[0] * (n % 2)}") for n in range(100)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    local = fit_toxicity(documents_df, labels_df, Training(steps=4))
    distributed = fit_toxicity(
        documents_df, labels_df, Training(steps=4, max_local_entries=0)
    )
    assert (
        local.embeddings.any() and distributed.ngrams.tolist() == local.ngrams.tolist()
    )
    for name in ("embeddings", "weights", "bias"):
        assert getattr(distributed, name) == pytest.approx(
            getattr(local, name), abs=1e-3
        )


def test_toxicity_model_handles_degenerate_training_data(spark):
    empty_model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert (
        score_toxicity(spark, empty_model) == []
        and score_toxicity(spark, empty_model, "x")[0] < 0.01
    )
    single_class_model = fit_toxicity(
        make_documents_df(spark, [(1, "x")]), make_labels_df(spark, [(1, 0), (1, 1)])
    )
    assert score_toxicity(spark, single_class_model, "y")[0] > 0.99
    no_words_model = fit_toxicity(
        make_documents_df(spark, [(1, ""), (2, None)]),
        make_labels_df(spark, [(1, 0), (2, 1)]),
    )
    assert score_toxicity(spark, no_words_model, "y") == [pytest.approx(0.5, abs=0.05)]


def test_statistics_match_hand_computed_values(spark):
    rows = quality.compute_document_statistics(
        make_documents_df(spark, [(1, "Go go go go go!\n#1"), (2, None)])
    ).collect()
    stats = dict(zip(STATISTICS, rows[0].statistics))
    expected_ratios = {
        "repeated_words": 2 / 6,
        "commonest_word": 2 / 6,
        "unfinished_lines": 1 / 2,
    }
    expected_ratios |= {
        "symbols": 1 / 19,
        "short_words": 1,
        "repeated_lines": 0,
        "repeated_trigrams": 0,
    }
    assert {name: stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )
    assert stats["log_words"] == pytest.approx(np.log(7)) and not any(
        rows[1].statistics
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = quality.FourierFeatures.draw(np.full(3, 2.0), 20_000, 0)(
        pa.array(points.tolist())
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - 1 - kernel).max() < 0.04


def test_quality_model_matches_local_ridge_regression_and_fits_nonlinear_labels(
    scattered,
):
    sizes = [3, 60, 2000]
    rows = [(n, make_text(sizes[n % 3] + n % 4, n)) for n in range(90)]
    labels = dict([(n, int(n % 3 == 1)) for n in range(90)] + EDGE_CASE_LABELS[1:])
    stats_df = quality.compute_document_statistics(
        make_documents_df(scattered, rows + EDGE_CASE_ROWS)
    )
    model = quality.fit_quality(
        stats_df, make_labels_df(scattered, [*labels.items(), *EDGE_CASE_LABELS])
    )

    examples = [row for row in stats_df.collect() if labels.get(row.doc_id) is not None]
    design = model.features(pa.array([row.statistics for row in examples]))
    gram = design.T @ design + quality.TrainingConfig().ridge * np.eye(design.shape[1])
    weights = np.linalg.solve(gram, design.T @ [labels[row.doc_id] for row in examples])
    assert model.weights == pytest.approx(weights, abs=1e-8)
    assert (np.diff(model.probabilities) >= 0).all()
    texts = [make_text(size, "unseen") for size in sizes] + [
        None,
        "",
        make_text(200_000, "long"),
    ]
    *scores, long_text_score = score_quality(scattered, model, *texts)
    assert [round(score) for score in scores] == [
        0,
        1,
        0,
        0,
        0,
    ] and 0 <= long_text_score <= 1


def test_quality_model_handles_degenerate_training_data(spark):
    empty_model = quality.fit_quality(
        quality.compute_document_statistics(make_documents_df(spark, [])),
        make_labels_df(spark, []),
    )
    assert score_quality(spark, empty_model) == [] and score_quality(
        spark, empty_model, "x"
    ) == [0.5]
    stats_df = quality.compute_document_statistics(make_documents_df(spark, [(1, "x")]))
    single_example_model = quality.fit_quality(
        stats_df, make_labels_df(spark, [(1, 1)])
    )
    assert score_quality(spark, single_example_model, "other text") == [1.0]


@pytest.mark.parametrize("label", QUERIES)
def test_held_out_accuracy_stays_high_when_held_out_labels_are_flipped(
    spark, tmp_path, label
):
    query, n_folds, held_out_fold = QUERIES[label]
    true_labels = dict(read_sample_rows("labels", "doc_id", label, size="sf0.1"))
    held_out = {
        i for i in true_labels if zlib.crc32(str(i).encode()) % n_folds == held_out_fold
    }
    flipped_labels = [
        (i, 1 - value if i in held_out else value) for i, value in true_labels.items()
    ]
    spark.createDataFrame(flipped_labels, ["doc_id", label]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_folder('sf0.1')}/documents.parquet"
    )

    predictions = {row.doc_id: row for row in query(spark, str(tmp_path)).collect()}
    assert {i for i in true_labels if predictions[i].held_out} == held_out
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        for r in predictions.values()
    )
    for value in (0, 1):
        assert (
            np.mean(
                [
                    predictions[i].predicted == value
                    for i in held_out
                    if true_labels[i] == value
                ]
            )
            > 0.93
        )
