"""Out-of-sample validation: holdout evaluation, backtesting and cross-validation."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from decimal import Decimal
from functools import reduce
from itertools import accumulate, product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, dayofmonth, get, greatest, lit, log, when

from alertloom.functions.times import parse_time, utc_date, week_start
from alertloom.ml.evaluation import accuracy
from alertloom.ml.holdout import mark_held_out
from alertloom.ml.parallel import side_by_side
from alertloom.ml.penalized import TrainingSet
from alertloom.ml.training import count_terms, fit_classifier
from alertloom.scaling.reuse import cached, materialize, with_expensive_column
from alertloom.sinks.tables import empty_table, create_small_dataframe

PENALTIES = (Decimal("0.001"), Decimal("0.01"), Decimal("0.1"))
FOLDS = 3

_TOLERANCE = 1e-7
_SMALLEST_PROBABILITY = 1e-15

_HOLDOUT_SCHEMA = "columnid string, id string, sentiment int, held_out boolean, prediction int, accuracy double"
_BACKTEST_SCHEMA = (
    "columnid string, week_start date, train_rows bigint, sentiment int, prediction int, "
    "week_accuracy double"
)
_TUNING_SCHEMA = (
    "penalty decimal(4,3), fold int, train_rows bigint, test_rows bigint, log_loss double, "
    "chosen boolean"
)


def holdout_evaluation(labelled_df: DataFrame) -> DataFrame:
    """Fit on the training split and return every row's prediction with its split's accuracy."""
    if labelled_df.isEmpty():
        return empty_table(labelled_df.sparkSession, _HOLDOUT_SCHEMA)
    split_df = mark_held_out(labelled_df.select("columnid", "id", "sentiment", "tweet"))
    with cached(count_terms(split_df, "columnid", "id", "held_out")) as term_counts_df:
        classifier = fit_classifier(term_counts_df.filter(~col("held_out")))
        scored_df = materialize(
            classifier.score(term_counts_df, class_no="prediction").select(
                "columnid", "id", "sentiment", "held_out", "prediction"
            )
        )
    is_held_out = col("held_out")
    holdout_acc, train_acc = (
        accuracy(scored_df.filter(split), "prediction")
        for split in (is_held_out, ~is_held_out)
    )
    return scored_df.withColumn(
        "accuracy", when(is_held_out, holdout_acc).otherwise(train_acc)
    )


def weekly_backtest(labelled_df: DataFrame) -> DataFrame:
    """Classify each week after the first with a model trained on all preceding weeks."""
    dated_df = _with_posting_time(labelled_df).withColumn(
        "week_start", week_start(col("posted"))
    )
    with cached(count_terms(dated_df, "columnid", "week_start")) as term_counts_df:

        def evaluate_week(start_date: date, train_rows: int) -> DataFrame:
            classifier = fit_classifier(
                term_counts_df.filter(col("week_start") < start_date)
            )
            scored_df = materialize(
                classifier.score(
                    term_counts_df.filter(col("week_start") == start_date), "prediction"
                )
                .withColumn("train_rows", lit(train_rows).cast("bigint"))
                .select(
                    "columnid", "week_start", "train_rows", "sentiment", "prediction"
                )
            )
            return scored_df.withColumn(
                "week_accuracy", lit(accuracy(scored_df, "prediction"))
            )

        spark = labelled_df.sparkSession
        week_sizes = dict(
            sorted(term_counts_df.groupBy("week_start").count().collect())
        )
        weekly_dfs = side_by_side(
            spark, evaluate_week, list(week_sizes)[1:], accumulate(week_sizes.values())
        )
    return reduce(
        DataFrame.unionByName, weekly_dfs, empty_table(spark, _BACKTEST_SCHEMA)
    )


def tune_penalty(
    labelled_df: DataFrame,
    penalties: Sequence[Decimal] = PENALTIES,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate each penalty, reporting log loss per fold and marking the best as ``chosen``.

    Folds are grouped by day so alerts about one incident do not leak between train and test sets.
    """
    day = dayofmonth(utc_date(col("posted")))
    folds_df = _with_posting_time(labelled_df).withColumn("fold", day % num_folds)
    with cached(
        count_terms(folds_df, "fold")
    ) as term_counts_df, ExitStack() as cache_stack:
        spark = labelled_df.sparkSession
        fold_sizes = dict(term_counts_df.groupBy("fold").count().collect())
        if len(fold_sizes) < 2:
            return empty_table(spark, _TUNING_SCHEMA)

        def build_training_set(fold: int) -> TrainingSet:
            return TrainingSet.of(term_counts_df.filter(col("fold") != fold))

        def evaluate_fold(penalty: Decimal, fold: int) -> float:
            result = training_sets[fold].fit(float(penalty), _TOLERANCE)
            if not result.converged:
                raise RuntimeError(
                    f"fold {fold} did not converge with the penalty {penalty}"
                )
            return _log_loss(
                result.classifier.score(term_counts_df.filter(col("fold") == fold))
            )

        training_sets = dict(
            zip(
                fold_sizes,
                side_by_side(spark, build_training_set, fold_sizes),
                strict=True,
            )
        )
        for training_set in training_sets.values():
            cache_stack.enter_context(cached(training_set.blocks))
        trials = list(product(penalties, sorted(fold_sizes)))
        total_rows = sum(fold_sizes.values())
        trial_losses = side_by_side(spark, evaluate_fold, *zip(*trials, strict=True))
    loss_by_trial = dict(zip(trials, trial_losses, strict=True))

    def mean_loss(penalty: Decimal) -> float:
        return fmean(
            loss
            for (trial_penalty, _), loss in loss_by_trial.items()
            if trial_penalty == penalty
        )

    best_penalty = min(sorted(penalties, reverse=True), key=mean_loss)
    report_rows = [
        (
            penalty,
            fold,
            total_rows - fold_sizes[fold],
            fold_sizes[fold],
            loss,
            penalty == best_penalty,
        )
        for (penalty, fold), loss in loss_by_trial.items()
    ]
    return create_small_dataframe(spark, _TUNING_SCHEMA, report_rows)


def _log_loss(scored_df: DataFrame) -> float:
    label_probability = get("probability", col("sentiment"))
    return scored_df.agg(
        avg(-log(greatest(label_probability, lit(_SMALLEST_PROBABILITY))))
    ).first()[0]


def _with_posting_time(labelled_df: DataFrame) -> DataFrame:
    parsed_df = with_expensive_column(
        labelled_df, "posted", parse_time(col("created_at"))
    )
    return parsed_df.filter(col("posted").isNotNull())
