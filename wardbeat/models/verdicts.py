"""Window classification and false alarm scoring, trained on staff reviews.

Both models use a time-based split to mirror production: they train before a cutoff and are evaluated from it on.
"""

import logging
import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
)

from wardbeat.functions.signals import is_spike
from wardbeat.models.features import FEATURES, VERDICTS, WINDOW_KEY
from wardbeat.operators.sequences import with_preceding_sum
from wardbeat.storage import materialize, store

log = logging.getLogger(__name__)

_MIN_TRAINING_TASKS = 8
_TRAINING_ROWS_PER_TASK = 50_000
_SCORE_STEPS = 1_000_000


def _with_feature_vector(windows: DataFrame) -> DataFrame:
    """Add the `features` vector. Casting to float drops low-order bits that vary with Spark's summation order."""
    return windows.withColumn(
        "features",
        array_to_vector(array(*[col(name).cast("float") for name in FEATURES])),
    )


def _train_random_forest(
    train_df: DataFrame, class_counts: dict[int, int], balanced: bool, path: str
) -> RandomForestClassificationModel:
    """Train a random forest to predict `target`, save it to `path`, and return the reloaded model.

    The training data is partitioned and sorted by window key alone, so the same data always yields the same model.
    """
    num_rows = sum(class_counts.values())
    class_weights = [
        num_rows / class_counts[target] if balanced and target in class_counts else 1.0
        for target in range(max(class_counts) + 1)
    ]
    num_partitions = max(
        _MIN_TRAINING_TASKS, math.ceil(num_rows / _TRAINING_ROWS_PER_TASK)
    )
    partitioned = train_df.repartition(
        num_partitions, *WINDOW_KEY
    ).sortWithinPartitions(*WINDOW_KEY)
    weighted = _with_feature_vector(partitioned).withColumn(
        "weight", lit(class_weights)[col("target")]
    )
    classifier = RandomForestClassifier(
        labelCol="target", weightCol="weight", numTrees=20, maxDepth=6, seed=7
    )
    classifier.fit(weighted).save(path)
    return RandomForestClassificationModel.load(path)


def _split(
    windows: DataFrame, labels: DataFrame, cut_ms: int
) -> tuple[DataFrame, dict[int, int], DataFrame]:
    """Return the labelled training windows before `cut_ms`, their counts per `target`, and all windows from then on."""
    is_test = col("start_ms") >= cut_ms
    joined = materialize(
        windows.join(labels, list(WINDOW_KEY), "left").where(
            is_test | col("target").isNotNull()
        )
    )
    train_df = joined.where(~is_test)
    return (
        train_df,
        dict(train_df.groupBy("target").count().collect()),
        joined.where(is_test),
    )


def classify_windows(
    windows: DataFrame, labels: DataFrame, cut_ms: int, output: str
) -> DataFrame:
    """Predict a verdict for each window at or after `cut_ms`, defaulting to 'normal' if there is no training data.

    Uses balanced class weights. Writes the `model`, the `predictions` and their `recall` per label.
    """
    verdicts = lit(list(VERDICTS))
    targets = labels.withColumn(
        "target", (array_position(verdicts, col("label")) - 1).cast("int")
    )
    train_df, class_counts, test_df = _split(windows, targets, cut_ms)
    if class_counts:
        test_df = _train_random_forest(
            train_df, class_counts, balanced=True, path=f"{output}/model"
        ).transform(_with_feature_vector(test_df))
    predicted = verdicts[col("prediction").cast("int") if class_counts else 0]
    predictions = store(
        test_df.select(*WINDOW_KEY, "label", predicted.alias("predicted")),
        f"{output}/predictions",
    )

    recall = avg((col("label") == col("predicted")).cast("int")).alias("recall")
    report = (
        predictions.dropna(subset="label")
        .groupBy("label")
        .agg(count("*").alias("windows"), recall)
    )
    for row in store(report, f"{output}/recall").collect():
        log.info(
            "recall of %s: %.3f over %d windows", row.label, row.recall, row.windows
        )
    return predictions


def compute_auc(scores: DataFrame) -> DataFrame:
    """Return one row with the false and true alarm counts and the ROC `auc`, with false alarms as the positive class.

    Scores are binned to six decimals to avoid comparing every pair. Pairs in the same bin are ties and count as half.
    """
    score_bins = scores.groupBy(
        floor(col("score") * _SCORE_STEPS).alias("step"), lit(0).alias("scale")
    ).agg(
        count_if("false_alarm").alias("false"),
        count_if(~col("false_alarm")).alias("true"),
    )
    ranked = with_preceding_sum(
        score_bins, ["scale"], "step", math.isqrt(_SCORE_STEPS), "true", "true_below"
    )
    u_statistic = F.sum(col("false") * (col("true_below") + col("true") / 2))
    return ranked.agg(
        F.sum("false").alias("false_alarms"),
        F.sum("true").alias("true_alarms"),
        try_divide(try_divide(u_statistic, F.sum("false")), F.sum("true")).alias("auc"),
    )


def score_false_alarms(
    windows: DataFrame, labels: DataFrame, cut_ms: int, output: str
) -> DataFrame:
    """Estimate the probability that each alert at or after `cut_ms` is a false alarm (non-cardiac).

    Scores are 0.5 unless the training data has both classes. Writes the `model`, `scores` and `ranking` metrics.
    """
    is_false_alarm = col("label") != "cardiac"
    targets = labels.withColumns(
        {"false_alarm": is_false_alarm, "target": is_false_alarm.cast("int")}
    )
    train_df, class_counts, test_df = _split(
        windows.where(is_spike("max_signal")), targets, cut_ms
    )
    score = lit(0.5)
    if len(class_counts) == 2:
        test_df = _train_random_forest(
            train_df, class_counts, balanced=False, path=f"{output}/model"
        ).transform(_with_feature_vector(test_df))
        score = vector_to_array(col("probability"))[1]
    scores = store(
        test_df.select(*WINDOW_KEY, "false_alarm", score.alias("score")),
        f"{output}/scores",
    )
    log.info(
        "ranking of later alerts: %s",
        store(compute_auc(scores), f"{output}/ranking").first().asDict(),
    )
    return scores
