"""Model evaluation metrics over scored points: ``label, model_id, margin, score``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    lit,
    log,
    try_divide,
    zip_with,
)

from leadloom.functions.logistic import N_BANDS, predicted_label, score_band
from leadloom.operators.ordering import with_running_totals

OVERALL = "all"
_BUCKETS_PER_UNIT = 1000


def class_counts() -> list[Column]:
    """Return aggregate expressions for ``n_users`` and ``n_leads``."""
    return [count("*").alias("n_users"), count_if(col("label") == 1).alias("n_leads")]


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and balanced accuracy for each model."""
    predicted = predicted_label(col("margin"))
    cells = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    counts = [
        count_if((predicted == prediction) & (col("label") == label)).alias(name)
        for name, (prediction, label) in cells.items()
    ]
    tp, fp, tn, fn = (col(name) for name in cells)
    balanced = (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2
    return (
        scores.groupBy("model_id")
        .agg(count("*").alias("n_users"), *counts)
        .withColumns(
            {"accuracy": (tp + tn) / col("n_users"), "balanced_accuracy": balanced}
        )
    )


def auc(scores: DataFrame, *by: str) -> DataFrame:
    """Compute ``n_leads, n_others`` and the exact ROC ``auc`` per group; tied margins count as 0.5.

    For each positive (lead), count the negatives with a lower margin. Counting happens first within
    narrow buckets of distinct margins and then across buckets, so no task sorts a whole group.
    """
    n_pos, n_neg = col("n_leads"), col("n_others")
    count_aggs = [F.sum(n_pos).alias("n_leads"), F.sum(n_neg).alias("n_others")]

    def count_negatives_below(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return (F.sum(n_neg).over(window) - n_neg).cast("double")

    margins = (
        scores.groupBy(*by, "margin")
        .agg(
            count_if(col("label") == 1).alias("n_leads"),
            count_if(col("label") == 0).alias("n_others"),
        )
        .withColumn("bucket", floor(asinh("margin") * _BUCKETS_PER_UNIT))
        .withColumn(
            "wins", n_pos * (count_negatives_below("margin", *by, "bucket") + n_neg / 2)
        )
    )
    buckets = (
        margins.groupBy(*by, "bucket")
        .agg(*count_aggs, F.sum("wins").alias("wins"))
        .withColumn("wins", col("wins") + n_pos * count_negatives_below("bucket", *by))
    )
    return (
        buckets.groupBy(*by)
        .agg(*count_aggs, F.sum("wins").alias("wins"))
        .withColumn("auc", try_divide("wins", n_pos.cast("double") * n_neg))
        .drop("wins")
    )


def auc_by_model(scores: DataFrame) -> DataFrame:
    """Compute `auc` for each model, plus an overall row with the model id ``all``."""
    rollup_key = explode(array("model_id", lit(None)))
    return auc(scores.withColumn("model_id", rollup_key), "model_id").fillna(
        {"model_id": OVERALL}
    )


def cumulative_gains(scores: DataFrame, n_groups: int = 10) -> DataFrame:
    """Compute cumulative gains and lift by score decile, keeping ties in the same decile."""
    margins = scores.groupBy("margin").agg(
        *class_counts(), F.min("score").alias("score")
    )
    running_totals = with_running_totals(margins, desc("margin"), "n_users", "n_leads")
    decile = expr(f"({n_groups} * (n_users_so_far - n_users)) DIV n_users_total") + 1
    return (
        running_totals.groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.sum("n_users").alias("n_users"),
            F.sum("n_leads").alias("n_leads"),
            F.min("score").alias("min_score"),
            F.max(col("n_users_so_far") / col("n_users_total")).alias("user_share"),
            F.max(try_divide("n_leads_so_far", "n_leads_total")).alias("lead_share"),
        )
        .withColumn("lift", col("lead_share") / col("user_share"))
    )


def calibration(scores: DataFrame) -> DataFrame:
    """Compare the mean score with the observed lead rate for each model and score band."""
    return scores.groupBy("model_id", score_band(col("score")).alias("band")).agg(
        *class_counts(),
        avg("score").alias("mean_score"),
        avg("label").alias("lead_rate"),
        avg((col("score") - col("label")) ** 2).alias("brier"),
    )


def score_drift(daily_scores: DataFrame) -> DataFrame:
    """Compute each model's daily population stability index (PSI) against its first day."""
    band = score_band(col("score"))
    # Add-one smoothing keeps the logarithm finite for empty bands.
    shares = array(
        *(
            (count_if(band == index) + 1) / (count("*") + N_BANDS)
            for index in range(N_BANDS)
        )
    )
    model_window = Window.partitionBy("model_id").orderBy("log_day")
    psi_terms = zip_with("shares", "base_shares", lambda p, q: (p - q) * log(p / q))
    return (
        daily_scores.groupBy("model_id", "log_day")
        .agg(
            count("*").alias("n_users"),
            avg("score").alias("mean_score"),
            avg((col("n_features") == 0).cast("int")).alias("featureless_share"),
            shares.alias("shares"),
        )
        .withColumn("base_day", first("log_day").over(model_window))
        .withColumn("base_shares", first("shares").over(model_window))
        .withColumn("psi", aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x))
        .drop("shares", "base_shares")
    )
