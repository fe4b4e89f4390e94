"""Mix sources to target weights using capped water-filling. Runs entirely in the JVM.

Each source is allocated `weight * level` words, capped at `max_epochs` times its size. The level is
raised until the budget is met, redistributing the excess of capped sources to the others by weight.
Each source then repeats all its documents once per whole epoch. For the remaining fractional epoch,
documents are sampled in a seeded random order until the target is reached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.hashing import uniform
from tillstone.llm.frames import pack_row, unpack_row, sanitized_text
from tillstone.operators.joins import lookup_join
from tillstone.operators.numbering import with_dense_ids
from tillstone.runtime.scratch import materialize


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(sanitized_text(), F.lit(r"\S+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = docs.selectExpr("string(source) AS source").distinct()
    numbered = with_dense_ids(sources, [F.asc_nulls_last("source")], "number")
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """Compute how many copies of each document to use in a mix of `budget` times the corpus size.

    `docs` needs `doc_id` and `source`, plus `text` unless `size` overrides the default word count.
    `weights` needs `source` and `weight`. Returns every input row and column, plus `size`,
    `source_size`, the source's `target` and the document's number of `copies`; these replace input
    columns of the same name. Documents are never split, so a source misses its target by at most half
    a document. If all sources reach their cap, the mix is smaller than the budget.

    A null source is treated as its own source, and a null size as 0. A source with no words or no
    positive weight gets no copies, and a source listed twice uses its larger weight. Rows that share
    an id, or have a null id, are sampled together as one document.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("neither the budget nor the number of epochs can be negative")
    size = F.coalesce(word_count() if size is None else size, F.lit(0)).cast("long")
    packed = pack_row(
        docs, source_key=_source_key(), size=size, draw=uniform(seed, "doc_id")
    )
    sizes = materialize(packed.drop("row"))
    targets = _allocate_budget(_build_source_table(sizes, weights, max_epochs), budget)
    with_plan = lookup_join(
        packed,
        materialize(_build_sampling_plan(sizes, targets)),
        "source_key",
        keys_as_in=sizes,
    )
    copies = F.expr("whole_epochs + if(draw < first_undrawn, 1, 0)")
    return unpack_row(
        with_plan,
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        copies=copies
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a zero-based `epoch`."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(0L, copies - 1))")
    )


def _source_key() -> Column:
    """Return a non-null join key for `source`."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _build_source_table(
    sizes: DataFrame, weights: DataFrame, max_epochs: float
) -> DataFrame:
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("source_key").agg(
        F.expr("sum(size) AS source_size"), F.expr("count(*) AS documents")
    )
    weighted = totals.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    return materialize(
        weighted.withColumn("cap", F.col("source_size") * float(max_epochs))
    )


def _allocate_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Add each source's `target`. Each iteration caps the sources over their limit and redistributes the excess."""
    level, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = F.col("weight") * level < F.col("cap")
        total, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0.0).otherwise(F.col("cap"))),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return sources.withColumn("target", F.least("cap", F.col("weight") * level))
        level = max(level, (budget * total - capped_words) / uncapped_weight)
        prev_uncapped_count = uncapped_count


def _build_sampling_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's `whole_epochs` and the `draw` threshold below which documents get an extra copy.

    A source with n documents is split into sqrt(n) strata by `draw`. The running total is computed over
    the strata first, then only over the documents of the stratum in which it reaches the remainder.
    """
    epochs = targets.selectExpr(
        "source_key",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS whole_epochs",
        "target - whole_epochs * source_size AS remainder",
        "ceil(sqrt(documents)) AS strata",
    )
    candidates = lookup_join(sizes, epochs.filter("remainder > 0"), "source_key")
    candidates = candidates.withColumn("stratum", F.expr("floor(draw * strata)"))
    cutoff_stratum = _find_cutoff_step(candidates, "stratum").selectExpr(
        "source_key", "stratum", "remainder - before AS remainder"
    )
    cutoff_docs = lookup_join(
        candidates.drop("remainder"),
        materialize(cutoff_stratum),
        ["source_key", "stratum"],
    )
    # Include the document that reaches the remainder if at least half of it fits. Draws are multiples of 2^-53.
    thresholds = _find_cutoff_step(cutoff_docs, "draw").selectExpr(
        "source_key",
        "if(before + size / 2 <= remainder, draw + pow(2, -53), draw) AS first_undrawn",
    )
    return epochs.drop("remainder", "strata").join(thresholds, "source_key", "left")


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find each source's step where the running total reaches the remainder, with its `size` and the total `before` it."""
    steps = df.groupBy("source_key", "remainder", step_col).agg(
        F.sum("size").alias("size")
    )
    cumulative_window = (
        Window.partitionBy("source_key")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_totals = steps.withColumn(
        "before", F.sum("size").over(cumulative_window) - F.col("size")
    )
    return with_totals.filter("before < remainder AND remainder <= before + size")
