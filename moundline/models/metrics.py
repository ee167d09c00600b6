"""Validation splits and evaluation metrics. Each metric is computed for all groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundline.functions.dates import season
from moundline.models.features import OUTCOMES, filter_completed_at_bats
from moundline.operators.pitches import deduplicate_pitches
from moundline.operators.relational import fill_missing_keys

FOLDS = 5
DECISION_THRESHOLD = 0.5
CALIBRATION_BINS = 10
# Probabilities are quantized to this many steps for ranking, bounding each group's histogram size.
_SCORE_STEPS = 1_000_000


def fold() -> Column:
    """Assign folds by hashing season and game, so a game's correlated at-bats share a fold."""
    game_hash = F.xxhash64("season", F.col("game_pk").cast("bigint"))
    return (F.pmod(game_hash, F.lit(FOLDS)) + 1).cast("int")


def with_split(df: DataFrame, dates_df: DataFrame | None = None) -> DataFrame:
    """Mark the latest month ``holdout``, the rest of its season ``test`` and other rows ``train``.

    ``dates_df`` is an optional DataFrame with the same max ``game_date`` that is cheaper to scan.
    """
    max_date = (df if dates_df is None else dates_df).agg(F.max("game_date")).scalar()
    split = """CASE WHEN game_date >= trunc(_last_day, 'month') THEN 'holdout'
                    WHEN game_date >= trunc(_last_day, 'year') THEN 'test'
                    ELSE 'train' END"""
    return df.withColumn("_last_day", max_date).selectExpr(
        *df.columns, f"{split} AS split"
    )


def validation_splits(pitches: DataFrame) -> DataFrame:
    """Assign a split and fold to each at-bat."""
    completed = filter_completed_at_bats(pitches)
    at_bats = deduplicate_pitches(completed, "game_date").withColumn("season", season())
    return with_split(at_bats, completed).withColumn("fold", fold())


def unpivot_targets(scored: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per at-bat and outcome, with ``target``, ``label`` and ``probability``."""
    stack_args = ", ".join(f"'{name}', is_{name}, p_{name}" for name in OUTCOMES)
    stack_expr = f"stack({len(OUTCOMES)}, {stack_args}) AS (target, label, probability)"
    return scored.selectExpr(*id_cols, stack_expr)


def classification_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, accuracy, precision, recall and ROC-AUC of ``probability`` vs. ``label``."""
    histogram = scored.groupBy(
        *by, F.floor(F.col("probability") * _SCORE_STEPS).alias("step")
    ).agg(F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no"))
    negatives_below = (
        F.sum("no").over(Window.partitionBy(*by).orderBy("step")) - F.col("no") / 2
    )
    predicted_label = (F.col("step") >= DECISION_THRESHOLD * _SCORE_STEPS).cast("int")
    return (
        histogram.withColumn("outranked", negatives_below)
        .groupBy(*by)
        .agg(
            F.expr("sum(yes + no) AS n"),
            F.expr("sum(yes) AS positives"),
            F.sum(predicted_label * F.col("yes")).alias("true_positives"),
            F.sum(predicted_label * F.col("no")).alias("false_positives"),
            F.expr("sum(yes * outranked) AS ordered_pairs"),
        )
        .selectExpr(
            *by,
            "n",
            "positives",
            "true_positives",
            "false_positives",
            "(true_positives + n - positives - false_positives) / n AS accuracy",
            "try_divide(true_positives, true_positives + false_positives) AS precision",
            "try_divide(true_positives, positives) AS recall",
            "try_divide(ordered_pairs, double(positives) * (n - positives)) AS roc_auc",
        )
    )


def regression_metrics(
    scored: DataFrame,
    by: Sequence[str],
    label_col: str,
    prediction_col: str,
    baseline: float | None,
) -> DataFrame:
    """Compute RMSE, MAE and R-squared, plus the RMSE of a constant ``baseline`` prediction."""
    actual = F.col(label_col)
    error = F.col(prediction_col) - actual
    mean_squared_error = F.avg(error**2)
    has_variance = F.min(actual) < F.max(actual)
    return scored.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(actual).alias(f"mean_{label_col}"),
        F.sqrt(F.avg((actual - F.lit(baseline)) ** 2)).alias("baseline_rmse"),
        F.sqrt(mean_squared_error).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(has_variance, 1 - mean_squared_error / F.var_pop(actual)).alias("r2"),
    )


def calibration_table(scored: DataFrame, num_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compare predicted and observed rates by outcome and probability bin, including empty bins."""
    bin_index = F.least(
        F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    bin_stats = (
        unpivot_targets(scored)
        .groupBy("target", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.count_if("label").alias("positives"),
            F.avg("probability").alias("mean_predicted"),
        )
    )
    target_window = Window.partitionBy("target")
    metrics = {
        "observed_rate": F.try_divide("positives", "n"),
        "total_rows": F.sum("n").over(target_window),
        "total_positives": F.sum("positives").over(target_window),
    }
    all_bins = fill_missing_keys(bin_stats, target=OUTCOMES, bin=range(num_bins))
    return all_bins.fillna(0, ["n", "positives"]).withColumns(metrics)
