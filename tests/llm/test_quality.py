"""Tests for the weak-supervision label model and the quality scorer trained on its labels."""

import numpy as np
import pyarrow as pa
import pytest

from moundline.llm.labellers import LABELLING_FUNCTIONS, TextProfiles
from moundline.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    make_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def generate_corrupted_text(seed):
    """Generate low-quality test text with one of five corruption patterns, chosen by the seed."""
    tokens = words(seed, 60)
    return (
        " ".join(word + "$$$" for word in tokens),
        " ".join(word.upper() + "!!" for word in tokens),
        " | ".join(tokens),
        " ".join(tokens[:4] * 20),
        " ".join(f"{seed * n % 977}%" for n in range(1, 60)),
    )[seed % 5]


def make_corpus(spark, seeds):
    return make_documents(
        spark,
        [
            (
                n,
                (
                    generate_corrupted_text(n)
                    if n % 7 == 0
                    else generate_prose(n, 4 + n % 150)
                ),
            )
            for n in seeds
        ],
    )


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.8, 0.99, 0.7, 0.9])
    accuracy_on_bad = np.array([0.6, 0.9, 0.5, 0.85, 0.75])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_statistics_match_manual_counts_and_labellers_abstain_on_short_texts():
    profiles = TextProfiles(
        pa.array(["BUY it it it it now!! | 42 Ends here.", "Hello", ""])
    )
    actual = {
        labeller.statistic: profiles.statistics[labeller.statistic][0]
        for labeller in LABELLING_FUNCTIONS
    }
    expected = {
        "symbolic": 0.1,
        "letterless": 0.2,
        "noisy": 0.1,
        "shouted": 0.1,
        "plain": 0.8,
    }
    expected |= {
        "connective": 0.4,
        "commonest": 0.4,
        "stutter": 0.3,
        "repetition": 1 / 8,
    }
    assert actual == pytest.approx({**expected, "variety": np.log(7) / np.log(10)})
    assert not profiles.votes()[1:].any()


def test_model_trained_on_bounded_sample_classifies_held_out_texts(spark):
    model = fit_quality_model(make_corpus(spark, range(1500)), training_texts=600)
    predictions = collect_sorted_rows(
        score_quality(make_corpus(spark, range(2000, 2500)), model), "doc_id", "kept"
    )
    assert (
        np.mean([is_kept == (doc_id % 7 > 0) for doc_id, is_kept in predictions])
        >= 0.99
    )


def test_duplicate_low_quality_texts_do_not_change_model_weights(spark):
    corpus = make_corpus(spark, range(200))
    corpus_with_duplicates = corpus.union(
        make_documents(
            spark, [(n, generate_corrupted_text(0)) for n in range(1000, 2000)]
        )
    )
    assert np.array_equal(
        fit_quality_model(corpus_with_duplicates).weights,
        fit_quality_model(corpus).weights,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    clean_rows = [
        (1, generate_prose(1, 50)),
        (1, generate_prose(1, 50)),
        (2, generate_prose(2, 200_000)),
        (None, "Yes."),
    ]
    corpus = with_conflicting_columns(
        make_documents(
            spark, [*clean_rows, (3, None), (4, " \n"), (5, generate_corrupted_text(1))]
        )
    )
    filtered_df = drop_low_quality(corpus)
    assert filtered_df.columns == corpus.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "kept") == [
        (*row, "extra") for row in clean_rows
    ]


@pytest.mark.parametrize(
    "rows, verdicts",
    [
        ([], []),
        ([(1, None), (2, "")], [False, False]),
        ([(1, generate_prose(1, 80))], [True]),
    ],
)
def test_scores_empty_and_single_class_corpora(spark, rows, verdicts):
    assert [
        row.kept for row in score_quality(make_documents(spark, rows)).collect()
    ] == verdicts
