"""Weakly supervised text quality classifier.

Overlapping labelling functions vote on every distinct text in the corpus. Expectation-maximisation
uses their agreement to estimate each function's accuracy on good and bad texts (Dawid and Skene,
1979), which gives every text a posterior probability of being good. These soft labels train a
logistic regression over hashed features, which can score a document even if all functions abstain.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.llm.frames import with_struct_fields
from moundline.llm.labellers import FEATURES, LABELLING_FUNCTIONS, TextProfiles
from moundline.llm.words import lengths_to_offsets, map_texts, sanitize_utf8
from moundline.sources.scratch import ScratchTables

TRAINING_SAMPLE_SIZE = 10_000
L2_PENALTY = 1e-4
# The priors assume that a labelling function accepts nearly all good texts and flags half the bad ones.
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.5
PRIOR_GOOD_SHARE = 0.8
PRIOR_TEXTS = 10
_MAX_EM_STEPS, _EM_TOLERANCE = 1000, 1e-10
_MAX_NEWTON_STEPS, _GRADIENT_TOLERANCE = 50, 1e-5

_EXAMPLE_SCHEMA = "columns array<short>, values array<float>, posterior double"


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the class prior and each labelling function's per-class accuracy."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def prior_odds(self) -> float:
        """Return the prior log-odds that a text is good."""
        return np.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        positive_llr = np.log(self.on_good / (1 - self.on_bad))
        negative_llr = np.log((1 - self.on_good) / self.on_bad)
        return _sigmoid(
            self.prior_odds() + (votes > 0) @ positive_llr + (votes < 0) @ negative_llr
        )

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on distinct vote patterns, weighted by ``counts``."""

        def smoothed_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + PRIOR_TEXTS * prior) / (trials + PRIOR_TEXTS)

        ones = np.ones(votes.shape[1])
        model = cls(PRIOR_GOOD_SHARE, PRIOR_ON_GOOD * ones, PRIOR_ON_BAD * ones)
        posterior = model.posterior(votes)
        for _ in range(_MAX_EM_STEPS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                smoothed_rate(good_counts.sum(), counts.sum(), PRIOR_GOOD_SHARE),
                smoothed_rate(
                    good_counts @ (votes > 0), good_counts @ (votes != 0), PRIOR_ON_GOOD
                ),
                smoothed_rate(
                    bad_counts @ (votes < 0), bad_counts @ (votes != 0), PRIOR_ON_BAD
                ),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=_EM_TOLERANCE):
                break
        return model


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over hashed features, with the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or 0 for a text without words."""
        profiles = TextProfiles(texts)
        rows, columns, values = profiles.features()
        margins = np.bincount(rows, self.weights[columns] * values, len(texts))
        return pa.array(
            _sigmoid(margins + self.labels.prior_odds()) * (profiles.lengths > 0)
        )


def _compute_votes(texts: pa.Array) -> pa.Array:
    votes = TextProfiles(texts).votes()
    return pa.ListArray.from_arrays(
        len(LABELLING_FUNCTIONS) * np.arange(len(votes) + 1), votes.ravel()
    )


def _build_training_examples(labels: LabelModel, texts: pa.Array) -> pa.Array:
    """Build each text's sparse feature vector (distinct columns and their values) and soft label."""
    profiles = TextProfiles(texts)
    rows, columns, values = profiles.features()
    flat_indices, inverse = np.unique(rows * FEATURES + columns, return_inverse=True)
    offsets = lengths_to_offsets(
        np.bincount(flat_indices // FEATURES, minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(
                offsets, (flat_indices % FEATURES).astype(np.int16)
            ),
            pa.ListArray.from_arrays(
                offsets, np.bincount(inverse, values).astype(np.float32)
            ),
            labels.posterior(profiles.votes()),
        ],
        ["columns", "values", "posterior"],
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system ``matvec(x) = rhs`` by conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step = (residual @ residual) / (direction @ product)
        solution = solution + step * direction
        prev_residual = residual
        residual = residual - step * product
        direction = residual + direction * (residual @ residual) / (
            prev_residual @ prev_residual
        )
    return solution


def _fit_scorer(examples: pa.Table, intercept: float) -> np.ndarray:
    """Fit L2-regularised logistic regression weights to soft labels using truncated Newton steps."""
    labels = examples["posterior"].to_numpy()
    num_examples = len(examples)
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    lengths = pc.list_value_length(examples["columns"]).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[columns] * values, starts)

    def mean_rmatvec(errors: np.ndarray) -> np.ndarray:
        return (
            np.bincount(columns, np.repeat(errors, lengths) * values, FEATURES)
            / num_examples
        )

    def loss(weights: np.ndarray) -> float:
        margins = matvec(weights) + intercept
        penalty = L2_PENALTY * (weights @ weights) / 2
        return np.mean(np.logaddexp(0, margins) - labels * margins) + penalty

    weights = np.zeros(FEATURES)
    for _ in range(_MAX_NEWTON_STEPS):
        scores = _sigmoid(matvec(weights) + intercept)
        gradient, curvature = mean_rmatvec(
            scores - labels
        ) + L2_PENALTY * weights, scores * (1 - scores)
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        step = _solve_conjugate_gradient(
            lambda v: mean_rmatvec(curvature * matvec(v)) + L2_PENALTY * v, gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def fit_quality_model(
    documents: DataFrame,
    training_texts: int = TRAINING_SAMPLE_SIZE,
    seed: int = 0,
    text: str = "text",
) -> QualityModel:
    """Fit the label model on all distinct texts, and the scorer on a sample of ``training_texts``.

    The sample consists of the texts with the smallest seeded hashes. Only their features are
    collected to the driver, at most ``FEATURES`` per text. Both steps deduplicate the texts, so a
    heavily repeated text cannot bias the model.
    """
    texts = documents.select(sanitize_utf8(text).alias("text")).filter(
        F.col("text").rlike(r"\S")
    )
    texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    with ScratchTables(documents.sparkSession) as scratch:
        text_votes = texts.select(
            "draw", map_texts("text", _compute_votes, "array<byte>").alias("votes")
        )
        deduped_votes = scratch.store(text_votes.distinct())
        # Safe to collect at any corpus size: there are at most 3 ** len(LABELLING_FUNCTIONS) patterns.
        patterns = sorted(deduped_votes.groupBy("votes").count().collect())
        label_model = LabelModel.fit(
            np.reshape(
                [votes for votes, _ in patterns], (-1, len(LABELLING_FUNCTIONS))
            ),
            np.array([count for _, count in patterns]),
        )
        cutoff = (
            deduped_votes.orderBy("draw")
            .limit(training_texts)
            .agg(F.max("draw"))
            .first()[0]
        )
    if cutoff is None:
        return QualityModel(label_model, np.zeros(FEATURES))
    sample = texts.filter(F.col("draw") <= cutoff).distinct()
    example = map_texts(
        "text", partial(_build_training_examples, label_model), _EXAMPLE_SCHEMA
    ).alias("example")
    examples = (
        sample.select("draw", example)
        .select("draw", "example.*")
        .toArrow()
        .sort_by("draw")
    )
    return QualityModel(label_model, _fit_scorer(examples, label_model.prior_odds()))


def score_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1 and a ``kept`` flag for rows that meet the threshold.

    If ``model`` is omitted, one is fitted on ``documents``. Scores are rounded to six decimals, and
    the threshold is inclusive.

    A row's score depends only on its full text, so duplicate rows get the same score and ids may be
    null. A null or blank text scores 0. The two output columns overwrite existing columns of the
    same name, all other columns pass through, and empty input returns an empty result.
    """
    model = model or fit_quality_model(documents, text=text)
    score = F.round(map_texts(text, model.scores, "double"), 6)
    return with_struct_fields(
        documents,
        F.struct(score.alias("quality_score"), (score >= threshold).alias("kept")),
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as kept, with their original columns."""
    packed = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return score_quality(packed, model, threshold).filter("kept").select("row.*")
