"""Out-of-fold predictions using k-fold cross-fitting grouped by student."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from starforge.session import run_concurrently
from starforge.storage import stage

NUM_FOLDS = 5


def cross_fit(
    examples: DataFrame,
    features: Sequence[Column],
    label: str,
    estimator: Estimator,
    default: float,
) -> DataFrame:
    """Add an out-of-fold ``prediction`` of ``label``, without leaking the student's own labels.

    Students are hashed into folds by id, and each fold is scored by a model trained on the others.
    If the training folds have one distinct label, predict it; if they are empty, use ``default``.
    """
    feature_cols = {
        f"_feature{index}": feature.cast("double")
        for index, feature in enumerate(features)
    }
    fold_col = pmod(xxhash64("student_id"), lit(NUM_FOLDS))
    staged_df = stage(examples.withColumn("fold", fold_col), "examples")
    prepared_df = staged_df.withColumns(
        feature_cols | {"label": col(label).cast("double")}
    )
    min_max_aggs = [
        array(F.min(name), F.max(name)).alias(name) for name in ("label", *feature_cols)
    ]
    # Safe to collect: one row per fold.
    fold_ranges = prepared_df.groupBy("fold").agg(*min_max_aggs).collect()

    def score_fold(fold: int) -> DataFrame:
        def get_train_bounds(name: str) -> set[float]:
            return {
                bound for row in fold_ranges if row.fold != fold for bound in row[name]
            }

        is_held_out = col("fold") == fold
        if len(get_train_bounds("label")) < 2:
            constant = lit(min(get_train_bounds("label"), default=default))
            return prepared_df.filter(is_held_out).select(
                *examples.columns, constant.alias("prediction")
            )
        # Drop constant features, which would make the normal equations singular.
        varying_features = array(
            *(name for name in feature_cols if len(get_train_bounds(name)) > 1)
        )
        vectors_df = prepared_df.withColumn(
            "features", array_to_vector(varying_features.cast("array<double>"))
        )
        model = estimator.copy().fit(vectors_df.filter(~is_held_out))
        return model.transform(vectors_df.filter(is_held_out)).select(
            *examples.columns, "prediction"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(examples.sparkSession, score_fold, range(NUM_FOLDS)),
    )
