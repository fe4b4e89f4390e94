"""Naive Bayes text classification with leave-one-out prediction.

The model is a table of counts, so leaving one document out is a subtraction. That gives every
document a prediction from a model trained on all the others, for the cost of training once.

Only nonzero counts are stored, and a document is scored only for the labels that share a word with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import identifier
from tillstone.functions.text import html_words
from tillstone.operators.joins import many_to_many_join, lookup_join
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import repartition_for_parallelism
from tillstone.search.analysis import FIELDS

SMOOTHING = 0.1
# Log counts are summed as fixed-point integers in this unit, so sums don't depend on row order.
_UNIT = 1e-6


def predict_leave_one_out(documents: DataFrame, label_column: str) -> DataFrame:
    """Return each document's `id`, actual `label`, `predicted` label and `confidence` from 0 to 1.

    Features are the distinct words of each field, prefixed with the field number. Labels must not be null.
    """
    feature_exprs = (
        f"transform(array_distinct({html_words(field)}), word -> '{field_no}' || word)"
        for field_no, field in enumerate(FIELDS)
    )
    examples = repartition_for_parallelism(documents, "id").selectExpr(
        "id",
        f"{identifier(label_column)} AS label",
        f"concat({', '.join(feature_exprs)}) AS features",
    )
    examples = materialize(examples)
    features = examples.selectExpr(
        "id", "label", "size(features) AS own_features", "explode(features) AS feature"
    )
    model = materialize(
        features.groupBy("feature", F.col("label").alias("candidate")).count()
    )
    class_stats = examples.groupBy(F.col("label").alias("candidate")).agg(
        F.expr("count(*) AS documents"), F.expr("sum(size(features)) AS volume")
    )
    class_stats = materialize(class_stats)
    predictions = _predict_labels(
        _compute_log_likelihood_gains(features, model),
        class_stats,
        model.select("feature").distinct().count(),
    )
    fallback_label, fallback_confidence = _predict_from_priors(
        class_stats, examples.count()
    )
    return examples.join(predictions, "id", "left").select(
        "id",
        "label",
        F.coalesce("predicted", fallback_label).alias("predicted"),
        F.coalesce("chance", fallback_confidence).alias("confidence"),
    )


def _compute_log_likelihood_gains(features: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the log-likelihood gain from the other documents' counts, per document and `candidate` label.

    `shared_features` is the number of the document's features that also occur in another document.
    """
    feature_counts = many_to_many_join(features, model, "feature").withColumn(
        "others", F.expr("count - int(candidate = label)")
    )
    totals = model.groupBy("feature").agg(F.sum("count").alias("count"))
    shared_features = lookup_join(
        features.select("id", "feature"),
        totals.filter("count > 1"),
        "feature",
        "left_semi",
    )
    gains = (
        feature_counts.filter("others > 0")
        .groupBy("id", "label", "own_features", "candidate")
        .agg(
            F.expr(f"sum(bigint(ln(1 + others / {SMOOTHING}D) / {_UNIT}D)) AS evidence")
        )
    )
    return gains.join(
        shared_features.groupBy("id").agg(F.count("*").alias("shared_features")), "id"
    )


def _predict_labels(
    gains: DataFrame, class_stats: DataFrame, vocabulary_size: int
) -> DataFrame:
    """Convert gains to log posteriors and return the `predicted` label with its probability (`chance`)."""
    is_own_label = "int(candidate = label)"
    training_vocabulary_size = f"{vocabulary_size}L - own_features + shared_features"
    smoothed_total = f"volume - {is_own_label} * own_features + {SMOOTHING}D * ({training_vocabulary_size})"
    score = f"ln(documents - {is_own_label}) + evidence * {_UNIT}D - shared_features * ln({smoothed_total})"
    ranked = (
        lookup_join(gains, class_stats, "candidate")
        .groupBy("id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(-({score}) AS loss, candidate))) AS ranked"
            )
        )
    )
    return ranked.selectExpr(
        "id",
        "ranked[0].candidate AS predicted",
        "1 / aggregate(ranked, 0D, (total, rival) -> total + exp(ranked[0].loss - rival.loss)) AS chance",
    )


def _predict_from_priors(
    class_stats: DataFrame, document_count: int
) -> tuple[Column, Column]:
    """Return the other documents' most frequent label and its prior, for a document with no shared features."""
    top_classes = (
        class_stats.orderBy(F.desc("documents"), "candidate").limit(2).collect()
    )
    candidates = [
        F.struct(
            ((F.col("label") == label).cast("long") - class_size).alias("deficit"),
            F.lit(label).alias("label"),
        )
        for label, class_size, _ in top_classes
    ]
    best = F.array_min(
        F.array(*candidates).cast("array<struct<deficit: long, label: string>>")
    )
    return best["label"], -best["deficit"] / max(document_count - 1, 1)
