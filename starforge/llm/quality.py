"""A document quality classifier co-trained on a few labels and many unlabelled documents.

One classifier uses a document's content and the other its page metadata (``quality_views``). In each
round, both score every document outside the labelled sample, and a sample of each one's confident
predictions becomes pseudo-labels for the other (Blum and Mitchell, 1998). A labelled holdout set is
used to calibrate each view and then to fit the weights that blend them.

Features are computed once and materialised. Only bounded samples are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starforge.llm.batches import map_texts, pack_rows, unpack_rows
from starforge.llm.corpus import sanitize_text
from starforge.llm.logistic import LinearModel, fit_calibration, fit_logistic, sigmoid
from starforge.llm.quality_views import extract_feature_views
from starforge.storage import stage

VIEWS = ("content", "metadata")
CATEGORICAL_COLUMNS = ("source", "lang")
THRESHOLD = 0.5

# L2 regularisation strength, scaled for features in the range 0 to 255.
_L2_PENALTY = 255.0**2
_PSEUDO_LABEL_WEIGHT = 0.25
_HOLDOUT_INTERVAL = 4


class QualityModel(NamedTuple):
    """A calibrated classifier per view, their ``blend``, and the number of pseudo-labels each used."""

    categories: tuple[str, ...]
    views: tuple[LinearModel, ...] = ()
    blend: LinearModel | None = None
    pseudo_labels: tuple[int, ...] = ()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
    max_labelled: int = 20_000,
    rounds: int = 3,
    pseudo_labels_per_round: int = 2_000,
    min_confidence: float = 0.95,
) -> QualityModel:
    """Co-train a model on ``labels``, a table of ``doc_id`` and ``label_col`` (1 = good, 0 = bad).

    At most ``max_labelled`` labelled documents are used, sampled by a hash of their id. In each of
    the ``rounds``, a view adds up to ``pseudo_labels_per_round`` pseudo-labels, capped at the number
    of labelled examples. A document is eligible if its calibrated probability for either class is
    at least ``min_confidence``.

    Labels that are null, conflicting or match no document are ignored. Rows are deduplicated. A null
    or missing categorical value is treated as its own category. If either class has fewer than two
    examples, training is skipped and the model scores every text 0.5.
    """
    categorical_cols = tuple(categorical_cols)
    features = stage(_extract_features(docs, categorical_cols), "features")
    sample = _sample_labelled(features, labels, label_col, max_labelled)
    labelled = features.join(broadcast(sample), "doc_id")
    is_first_row = row_number().over(Window.partitionBy("doc_id").orderBy("draw")) == 1
    examples = _collect_examples(
        labelled.withColumn("first", is_first_row).filter("first")
    )
    is_good = examples["good"].to_numpy()
    if min(is_good.sum(), (~is_good).sum()) < 2:
        return QualityModel(categorical_cols)

    rank_in_class = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
    is_holdout = rank_in_class % _HOLDOUT_INTERVAL == 1
    holdout = examples.filter(is_holdout)
    train = examples.filter(~is_holdout)
    pseudo_labels = dict.fromkeys(VIEWS, examples.slice(0, 0))
    models = {
        view: _fit_view(view, train, pseudo_labels[view], holdout) for view in VIEWS
    }

    unlabelled = features.join(broadcast(sample), "doc_id", "anti")
    round_quota = min(pseudo_labels_per_round, len(examples))
    good_quota = math.floor(round_quota * is_good.mean())
    for round_num in range(1, rounds + 1):
        # Pseudo-labels are recomputed each round, so an improved teacher can correct earlier errors.
        quotas = {
            True: round_num * good_quota,
            False: round_num * (round_quota - good_quota),
        }
        candidates = _sample_pseudo_labels(unlabelled, models, min_confidence, quotas)
        teachers = candidates["teacher"].to_numpy()
        pseudo_labels = {
            view: candidates.filter(pa.array(teachers != view, pa.bool_()))
            for view in VIEWS
        }
        models = {
            view: _fit_view(view, train, pseudo_labels[view], holdout) for view in VIEWS
        }

    log_odds = np.column_stack(
        [models[view].log_odds(_unpack_matrix(holdout[view])) for view in VIEWS]
    )
    blend = fit_calibration(log_odds, holdout["good"].to_numpy())
    return QualityModel(
        categorical_cols,
        tuple(models.values()),
        blend,
        tuple(map(len, pseudo_labels.values())),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each view's probability that a document is good, plus ``quality_score`` and ``keep``.

    ``keep`` is true if the score is at least ``threshold``. Null, empty and blank texts score 0.
    Rows are scored independently, without a shuffle. Existing columns with the same names are
    overwritten.
    """
    scores = _predict_scores(docs, model)
    columns = {f"{name}_score": scores[name] for name in (*VIEWS, "quality")}
    return docs.withColumns(columns | {"keep": scores["quality"] >= threshold})


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
):
    """Filter to the rows that ``score_quality`` marks as ``keep``, preserving the input schema."""
    return docs.filter(_predict_scores(docs, model)["quality"] >= threshold)


def _input_columns(docs: DataFrame, categorical_cols: Sequence[str]) -> list[Column]:
    return [
        sanitize_text(),
        *(sanitize_text(c) if c in docs.columns else lit("") for c in categorical_cols),
    ]


def _predict_scores(docs: DataFrame, model: QualityModel) -> Column:
    field_names = [*VIEWS, "quality"]

    def score_batch(texts: pa.Array, *categories: pa.Array) -> pa.Array:
        log_odds = np.zeros((len(field_names), len(texts)))
        if model.views:
            views = zip(
                model.views, extract_feature_views(texts, categories), strict=True
            )
            log_odds[:-1] = [
                classifier.log_odds(matrix) for classifier, matrix in views
            ]
            log_odds[-1] = model.blend.log_odds(log_odds[:-1].T)
        has_text = [bool(text) and not text.isspace() for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            list(sigmoid(log_odds) * has_text), field_names
        )

    schema = ", ".join(f"{name} double" for name in field_names)
    return map_texts(
        lambda: score_batch, schema, *_input_columns(docs, model.categories)
    )


def _extract_features(docs: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Compute both feature views of each document, plus ``draw``, a hash used as the sampling key."""

    def featurize_batch(texts: pa.Array, *categories: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1)
        packed = [
            pack_rows(matrix, offsets)
            for matrix in extract_feature_views(texts, categories)
        ]
        return pa.StructArray.from_arrays(packed, VIEWS)

    schema = ", ".join(f"{view} binary" for view in VIEWS)
    inputs = _input_columns(docs, categorical_cols)
    sampling_key = shiftrightunsigned(xxhash64("doc_id", *inputs), 1).alias("draw")
    views = map_texts(lambda: featurize_batch, schema, *inputs).alias("views")
    return docs.select("doc_id", sampling_key, views).select(
        "doc_id", "draw", "views.*"
    )


def _sample_labelled(
    features: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled document ids, each with a boolean ``good`` label."""
    is_good = col(label_col).cast("double") >= 0.5
    label_ranges = labels.groupBy("doc_id").agg(
        F.min(is_good).alias("good"), F.max(is_good).alias("best")
    )
    valid_labels = label_ranges.filter(col("good") == col("best")).join(
        features, "doc_id", "semi"
    )
    return stage(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_rows).drop("best"), "labels"
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, LinearModel],
    min_confidence: float,
    quotas: Mapping[bool, int],
) -> pa.Table:
    """Sample confidently predicted documents, up to the quota for each ``teacher`` view and class."""

    def predict_view(view: str) -> Column:
        def predict_batch(packed: pa.Array) -> pa.Array:
            return pa.array(sigmoid(models[view].log_odds(_unpack_matrix(packed))))

        return arrow_udf(predict_batch, "double")(view).alias(view)

    scored = unlabelled.select("draw", *map(predict_view, VIEWS)).unpivot(
        "draw", VIEWS, "teacher", "belief"
    )
    probability = col("belief")
    group_cols = ["teacher", "good"]
    confident = scored.withColumn("good", probability > 0.5)
    confident = stage(confident, "opinions").filter(
        greatest(probability, 1 - probability) >= min_confidence
    )
    quota = when(col("good"), quotas[True]).otherwise(quotas[False])
    # Sampling keys are uniform, so this leaves about twice the quota to rank in each of the four groups.
    prefilter = col("draw") / 2.0**63 * col("count") <= 2 * quota + 32
    sampled = (
        confident.join(broadcast(confident.groupBy(group_cols).count()), group_cols)
        .filter(prefilter)
        .select(*group_cols, "draw")
        .distinct()
        .withColumn(
            "turn", row_number().over(Window.partitionBy(group_cols).orderBy("draw"))
        )
        .filter(col("turn") <= quota)
    )
    return _collect_examples(unlabelled.join(broadcast(sampled), "draw"), "teacher")


def _collect_examples(examples: DataFrame, *extra_cols: str) -> pa.Table:
    return (
        examples.select("draw", "good", *VIEWS, *extra_cols)
        .distinct()
        .toArrow()
        .sort_by("draw")
    )


def _unpack_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_rows(packed)[0].reshape(len(packed), -1)


def _fit_view(
    view: str, train: pa.Table, pseudo_labels: pa.Table, holdout: pa.Table
) -> LinearModel:
    features, labels = (
        pa.chunked_array(train[name].chunks + pseudo_labels[name].chunks)
        for name in (view, "good")
    )
    sample_weights = np.repeat(
        [1.0, _PSEUDO_LABEL_WEIGHT], [len(train), len(pseudo_labels)]
    )
    uncalibrated = fit_logistic(
        _unpack_matrix(features), labels.to_numpy(), _L2_PENALTY, sample_weights
    )
    log_odds = uncalibrated.log_odds(_unpack_matrix(holdout[view]))[:, None]
    (slope,), intercept = fit_calibration(log_odds, holdout["good"].to_numpy())
    return LinearModel(
        uncalibrated.weights * slope, uncalibrated.bias * slope + intercept
    )
