"""Binary classification metrics for any number of groups of any size.

The input is a table of *scored rows*: a ``label`` of 0 or 1 and a finite ``logit``. Rows are
pre-aggregated by logit, which reduces the shuffle size when many scores are tied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from riskloom.functions import classification as C
from riskloom.functions.columns import clip, finite, named, integer_divide
from riskloom.operators import ordering
from riskloom.operators.joins import join_groups, side_by_side
from riskloom.operators.ordering import SLICE_COLUMN

TEST_METRICS = ("test_loss", *C.CONFUSION_RATIOS, "roc_auc")


def classify(df: DataFrame, logit: str = "logit", threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` and ``prediction``, both null where the logit is not finite."""
    value = finite(logit)
    return df.withColumns(
        {
            "probability": C.sigmoid(value),
            "prediction": C.predicted_class(value, threshold),
        }
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``label`` is 0 or 1 and whose ``logit`` is finite."""
    return df.filter(col("label").isin(0, 1) & finite("logit").isNotNull())


def classification_metrics(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts and ratios. Invalid rows are skipped and counted in ``n_skipped``."""
    counts = C.confusion_counts(col("label"), C.predicted_class(finite("logit")))
    aggregated = df.groupBy(*keys).agg(count("*").alias("n_rows"), *counts)
    n_skipped = col("n_rows") - sum(map(col, C.CONFUSION_COUNTS))
    return aggregated.select(
        *keys, n_skipped.alias("n_skipped"), *C.CONFUSION_COUNTS
    ).withColumns(C.confusion_ratios())


def log_loss(
    scored: DataFrame, key: str, keys: Sequence[str] = (), batch_size: int = 64
) -> DataFrame:
    """Compute cross-entropy as ``mean_loss`` over rows and ``batch_mean_loss`` over batches in key order.

    In a mean of batch means, only rows in the final partial batch are weighted differently. Finding
    each group's highest keys is therefore enough, which avoids numbering every row.
    """
    losses = scored.select(
        *keys,
        named(key).alias("_key"),
        C.cross_entropy(col("logit"), col("label")).alias("loss"),
    )
    totals = losses.groupBy(*keys).agg(
        count("*").alias("n_rows"), F.sum("loss").alias("total")
    )
    tail_losses = (
        ordering.first_rows(losses, keys, [desc("_key")], batch_size)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("position", "loss")))["loss"].alias("tail"))
    )
    n_rows = col("n_rows")
    total_loss = col("total")
    n_batches = integer_divide(n_rows + (batch_size - 1), batch_size)
    last_batch_size = (n_rows - (n_batches - 1) * batch_size).cast("int")
    last_batch_loss = aggregate(
        F.slice("tail", 1, last_batch_size), lit(0.0), lambda acc, x: acc + x
    )
    batch_mean_sum = total_loss / batch_size + last_batch_loss * (
        1 / last_batch_size - 1 / batch_size
    )
    return side_by_side(totals, tail_losses, keys).select(
        *keys,
        "n_rows",
        n_batches.alias("n_batches"),
        try_divide(total_loss, n_rows).alias("mean_loss"),
        try_divide(batch_mean_sum, n_batches).alias("batch_mean_loss"),
    )


def _count_labels_by_score(
    scored: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    return scored.groupBy(*keys, score.alias("score")).agg(
        count_if(col("label") == 1).alias("n_positive"),
        count_if(col("label") == 0).alias("n_negative"),
    )


def _with_concordant_pairs(label_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``wins``, the concordant pair count for the positives at each score. Ties count as 0.5."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = (
        F.sum("n_negative").over(cumulative_window) - col("n_negative") / 2
    )
    return label_counts.withColumn("wins", col("n_positive") * negatives_below)


def _sum_aggregates(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _area_under_curve() -> Column:
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    return try_divide(col("wins"), n_pairs).alias("roc_auc")


def score_summary(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, mean loss, confusion matrix metrics and exact ROC AUC per group.

    Concordant pairs within a slice of the score range are counted with a window over that slice.
    Pairs across slices are derived from slice totals, since every positive in a slice ranks above
    all negatives in the preceding slices. The scored rows are read once.
    """
    label_counts = _count_labels_by_score(scored, keys, col("logit"))
    sliced = ordering.repartition_by_slice(
        ordering.assign_range_slices(label_counts, keys, ["score"])
    )
    logit = col("score")
    positives = col("n_positive")
    negatives = col("n_negative")
    predicted = C.predicted_class(logit)
    loss = positives * C.cross_entropy(logit, 1) + negatives * C.cross_entropy(logit, 0)
    slice_totals = (
        _with_concordant_pairs(sliced, [*keys, SLICE_COLUMN])
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *_sum_aggregates("n_positive", "n_negative", "wins"),
            F.sum(loss).alias("loss"),
            F.sum(predicted * positives).alias("tp"),
            F.sum(predicted * negatives).alias("fp"),
        )
    )
    preceding_negatives = ordering.sum_over_window(
        "n_negative", ordering.preceding_slices_window(keys)
    )
    group_totals = (
        slice_totals.withColumn(
            "wins", col("wins") + positives * preceding_negatives.cast("double")
        )
        .groupBy(*keys)
        .agg(*_sum_aggregates("n_positive", "n_negative", "wins", "loss", "tp", "fp"))
    )
    return group_totals.select(
        *keys,
        (positives + negatives).alias("n_rows"),
        positives,
        negatives,
        (col("loss") / (positives + negatives)).alias("mean_loss"),
        "tp",
        "fp",
        (positives - col("tp")).alias("fn"),
        (negatives - col("fp")).alias("tn"),
        _area_under_curve(),
    ).withColumns(C.confusion_ratios())


def roc_auc(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of correctly ranked positive-negative pairs, or null for a single class."""
    return score_summary(scored, keys).select(
        *keys, "n_positive", "n_negative", "roc_auc"
    )


def approx_roc_auc(
    scored: DataFrame, keys: Sequence[str] = (), bins: int = 2048
) -> DataFrame:
    """Approximate ``roc_auc`` with a histogram. Probabilities less than 1 / ``bins`` apart may tie."""
    histogram = _count_labels_by_score(
        scored, keys, floor(C.sigmoid(col("logit")) * bins)
    )
    group_totals = (
        _with_concordant_pairs(histogram, keys)
        .groupBy(*keys)
        .agg(*_sum_aggregates("n_positive", "n_negative", "wins"))
    )
    return group_totals.select(*keys, "n_positive", "n_negative", _area_under_curve())


def evaluate(
    scored: DataFrame, key: str, keys: Sequence[str] = (), batch_size: int = 64
) -> DataFrame:
    """Return ``score_summary`` plus ``test_loss``, the mean of batch means reported in training.

    The rows are read three times, so checkpoint them if they are expensive to compute.
    """
    losses = log_loss(scored, key, keys, batch_size)
    losses = losses.select(*keys, col("batch_mean_loss").alias("test_loss"))
    combine = join_groups if keys else side_by_side
    return combine(score_summary(scored, keys), losses, keys)


def roc_curve(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curves with one point per distinct logit, highest first."""
    label_counts = _count_labels_by_score(scored, keys, col("logit")).withColumn(
        "points", lit(1)
    )
    curve = ordering.with_running_totals(
        label_counts, keys, [desc("score")], ["points", "n_positive", "n_negative"]
    )
    tp = col("running_n_positive")
    fp = col("running_n_negative")
    return curve.select(
        *keys,
        col("running_points").alias("point_no"),
        col("score").alias("threshold_logit"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, col("total_n_positive")).alias("recall"),
        try_divide(fp, col("total_n_negative")).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def auc_interval(
    scored: DataFrame, keys: Sequence[str] = (), z: float = 1.96
) -> DataFrame:
    """Compute the AUC with a confidence interval of +/- ``z`` standard errors (DeLong et al., 1988).

    The standard error is null unless both classes have at least two rows.
    """
    label_counts = ordering.with_running_totals(
        _count_labels_by_score(scored, keys, col("logit")),
        keys,
        ["score"],
        ["n_positive", "n_negative"],
    )

    def aggregate_placements(class_col: str, other_col: str) -> tuple[Column, Column]:
        """Return a class's mean placement (fraction of the other class ranked lower) and that mean's variance."""
        placement = try_divide(
            col(f"running_{other_col}") - col(other_col) / 2, col(f"total_{other_col}")
        )
        mean, mean_sq = (
            try_divide(F.sum(col(class_col) * x), F.sum(class_col))
            for x in (placement, placement * placement)
        )
        return mean, try_divide(F.abs(mean_sq - mean * mean), F.sum(class_col) - 1)

    auc, variance = aggregate_placements("n_positive", "n_negative")
    std_error = sqrt(variance + aggregate_placements("n_negative", "n_positive")[1])
    return label_counts.groupBy(*keys).agg(
        auc.alias("roc_auc"),
        std_error.alias("std_error"),
        clip(auc - z * std_error, 0.0, 1.0).alias("auc_low"),
        clip(auc + z * std_error, 0.0, 1.0).alias("auc_high"),
    )


def calibration(
    scored: DataFrame, keys: Sequence[str] = (), n_bands: int = 10
) -> DataFrame:
    """Compute the mean prediction and observed positive rate per zero-based probability ``band``."""
    band = least(floor(col("probability") * n_bands), lit(n_bands - 1)).cast("int")
    return (
        classify(scored)
        .groupBy(*keys, band.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("positive_rate"),
        )
    )


def threshold_sweep(
    scored: DataFrame,
    keys: Sequence[str] = (),
    threshold_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute confusion metrics per probability threshold. ``is_best`` marks the lowest that maximizes F1."""
    threshold_pcts = sorted(threshold_pcts)
    probability = col("probability")
    thresholds_reached = sum(
        (probability >= pct / 100).cast("int") for pct in threshold_pcts
    )
    label_counts = _count_labels_by_score(classify(scored), keys, thresholds_reached)
    per_threshold = label_counts.select(
        "*", posexplode(lit(threshold_pcts)).alias("no", "threshold_pct")
    )
    predicted = (col("score") > col("no")).cast("int")
    counts = per_threshold.groupBy(*keys, "threshold_pct").agg(
        F.sum(predicted * col("n_positive")).alias("tp"),
        F.sum(predicted * col("n_negative")).alias("fp"),
        F.sum((1 - predicted) * col("n_positive")).alias("fn"),
        F.sum((1 - predicted) * col("n_negative")).alias("tn"),
    )
    # Use 24 decimal places because doubles cannot distinguish close F1 scores when counts are large.
    twice_tp = 2 * col("tp")
    n_errors = col("fp") + col("fn")
    decimal_f1 = try_divide(
        twice_tp.cast("decimal(38,24)"), (twice_tp + n_errors).cast("decimal(14,0)")
    )
    ranking_window = Window.partitionBy(*keys).orderBy(
        coalesce(decimal_f1, lit(0)).desc(), "threshold_pct"
    )
    return counts.withColumns(C.confusion_ratios()).withColumn(
        "is_best", row_number().over(ranking_window) == 1
    )
