"""Reproducible training, persistence and scoring of MLlib models."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Predictor, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor, RegressionModel, Regressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.models.boosting import BoostedTrees, GradientBoostingLearner
from moundline.session import map_concurrently
from moundline.sources.schemas import PITCH_KEY
from moundline.sources.scratch import cached, materialize

FEATURES_COLUMN = "_features"
SEED = 1

# Replaces missing and non-finite values. It is below every real value, so trees can split on it.
MISSING_VALUE_SENTINEL = -1e6

# Probabilities come from regression trees on 0/1 labels. MLlib's classification trees merge
# sibling leaves that predict the same class, which prunes a rare outcome's tree to a single leaf.
random_forest = partial(
    RandomForestRegressor,
    numTrees=20,
    maxDepth=5,
    minInstancesPerNode=200,
    featureSubsetStrategy="sqrt",
)
gradient_boosting = GradientBoostingLearner(
    trees=15, depth=3, min_leaf_rows=200, step=0.3
)

# Small training sets use up to 16 partitions; large ones use one partition per million rows.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000
_SMALL_JOB_TASKS = 16


class SeasonSplit(NamedTuple):
    """A training set of earlier seasons and a holdout set of the latest season."""

    training: DataFrame
    latest: DataFrame


def split_latest_season(df: DataFrame) -> SeasonSplit:
    """Materialize a feature table partitioned by season and hold out the latest season."""
    return hold_out_latest_season(materialize(df, partition_by=["season"]))


def hold_out_latest_season(df: DataFrame) -> SeasonSplit:
    """Split a materialized feature table into earlier seasons and the latest season."""
    latest_season = F.lit(df.agg(F.max("season")).first()[0])
    return SeasonSplit(
        df.filter(F.col("season") < latest_season),
        df.filter(F.col("season") == latest_season),
    )


def _repartition_deterministically(
    df: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort by key so that the partitioning depends only on the data.

    Learners sample per partition, so the model would otherwise vary with the input file layout
    or the cluster size.
    """
    min_partitions = min(math.ceil(row_count / _MIN_ROWS_PER_TASK), _SMALL_JOB_TASKS)
    num_partitions = max(min_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def fit_pipeline(
    df: DataFrame,
    row_count: int,
    key_cols: Sequence[str],
    feature_stages: Sequence[Estimator | Transformer],
    learners: Sequence[Predictor],
) -> PipelineModel:
    """Encode the features once and fit all learners concurrently on the cached result."""
    repartitioned = _repartition_deterministically(df, row_count, key_cols)
    encoder = Pipeline(stages=list(feature_stages)).fit(df)
    label_cols = [learner.getLabelCol() for learner in learners]
    with cached(
        encoder.transform(repartitioned).select(FEATURES_COLUMN, *label_cols)
    ) as encoded:
        models = map_concurrently(
            df.sparkSession, lambda learner: learner.fit(encoded), learners
        )
    return PipelineModel([*encoder.stages, *models])


def build_vectorizer_stages(feature_exprs: Sequence[str]) -> list[Transformer]:
    """Build the pipeline stages that assemble numeric SQL expressions into the feature vector."""
    input_cols = [f"_input_{index}" for index in range(len(feature_exprs))]
    select_list = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(feature_exprs, input_cols)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COLUMN),
    ]


def model_path(model_dir: str) -> str:
    """Return the path of the saved model under ``model_dir``."""
    return f"{model_dir}/model"


def save_and_reload(model: PipelineModel, model_dir: str) -> PipelineModel:
    """Save and reload a model so that scoring uses the persisted version."""
    model.write().overwrite().save(model_path(model_dir))
    return PipelineModel.load(model_path(model_dir))


@dataclass(frozen=True)
class TreeModel:
    """One tree ensemble per label, trained on shared features.

    ``labels`` maps each output column to its label column. Outputs named ``p_...`` are
    probabilities and are clipped to [0, 1]. ``key`` identifies a training row.
    """

    features: Sequence[str]
    labels: Mapping[str, str]
    learner: Callable[..., Regressor] | GradientBoostingLearner = random_forest
    key: Sequence[str] = PITCH_KEY

    def fit(
        self, train_df: DataFrame, model_dir: str | None = None
    ) -> PipelineModel | None:
        """Train the model and save it to ``model_dir`` if given. Return None for empty input."""
        row_count = train_df.count()
        if not row_count:
            return None
        label_exprs = [f"double({label}) AS {label}" for label in self.labels.values()]
        df = train_df.selectExpr(*self.key, *self.features, *label_exprs)
        fit_fn = (
            self._boost
            if isinstance(self.learner, GradientBoostingLearner)
            else self._fit_each_label
        )
        model = fit_fn(df, row_count)
        return save_and_reload(model, model_dir) if model_dir else model

    def score(
        self, model: PipelineModel | None, df: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        """Add the prediction columns. Return an empty DataFrame if ``model`` is None."""
        if model is None:
            return self.unscored(df).limit(0)
        output_exprs = [
            (
                f"least(greatest({name}, 0D), 1D) AS {name}"
                if name.startswith("p_")
                else name
            )
            for name in self.labels
        ]
        return model.transform(df).selectExpr(*df.columns, *output_exprs, *extra_exprs)

    def unscored(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns as nulls."""
        return df.withColumns(dict.fromkeys(self.labels, F.lit(None).cast("double")))

    def fit_and_score(
        self, split: SeasonSplit, model_dir: str | None = None
    ) -> DataFrame:
        """Train on the earlier seasons and score the latest."""
        return self.score(self.fit(split.training, model_dir), split.latest)

    def ensembles(
        self, model: PipelineModel
    ) -> dict[str, RegressionModel | BoostedTrees]:
        """Return the fitted tree ensemble for each output column."""
        return dict(zip(self.labels, model.stages[-len(self.labels) :]))

    def _fit_each_label(self, df: DataFrame, row_count: int) -> PipelineModel:
        learners = [
            self.learner(
                featuresCol=FEATURES_COLUMN,
                labelCol=label,
                predictionCol=output,
                seed=SEED,
            )
            for output, label in self.labels.items()
        ]
        return fit_pipeline(df, row_count, self.key, self._encoding(df), learners)

    def _boost(self, df: DataFrame, row_count: int) -> PipelineModel:
        encoder = Pipeline(stages=self._encoding(df)).fit(df)
        encoded = encoder.transform(
            _repartition_deterministically(df, row_count, self.key)
        )
        input_cols = encoder.stages[-1].getInputCols()
        models = self.learner.fit(encoded, row_count, input_cols, self.labels, SEED)
        return PipelineModel([*encoder.stages, *models])

    def _encoding(self, df: DataFrame) -> list[Estimator | Transformer]:
        string_cols = [
            name
            for name, dtype in df.dtypes
            if name in self.features and dtype == "string"
        ]
        index_cols = {name: f"_rank_of_{name}" for name in string_cols}
        indexers = [
            StringIndexer(inputCol=name, outputCol=index_col, handleInvalid="keep")
            for name, index_col in index_cols.items()
        ]
        cast_exprs = [f"double({index_cols.get(name, name)})" for name in self.features]
        feature_exprs = [
            f"if(abs({expr}) < double('inf'), {expr}, {MISSING_VALUE_SENTINEL}D)"
            for expr in cast_exprs
        ]
        return [*indexers, *build_vectorizer_stages(feature_exprs)]
