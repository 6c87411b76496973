"""Mix sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. A source that would exceed the epoch limit is capped, and its
excess is redistributed by weight until no source is over the limit. Each source meets its target with full epochs over
all its documents plus a partial epoch: documents are ordered by a seeded hash, and those up to a cutoff repeat once more.

The plan has one row per source. Texts are never shuffled as long as the plan is small enough for Spark to broadcast.
Running totals are computed in blocks to handle skew, so a single source can hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.keys import left_join_results
from tierhouse.llm.runtime import working_steps
from tierhouse.operators.joins import lookup
from tierhouse.operators.ordered import scan_in_order
from tierhouse.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Either a mapping from source to weight, where unlisted sources default to 0, or a sequence of weights assigned
# round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's repeat count so that the mix has `budget` times the word count of the corpus.

    Adds `size` (the word count of `text`, 0 for null), the `source_size` and `target` of the row's `source`, and
    `repeats`. A null source is treated like any other. A source's sampled word count is within half a document of its
    target, where rows with the same `doc_id` and `text` are sampled together as one document. If every weighted source
    is capped, the mix stays under budget. Sources with no words are not sampled.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        value >= 0 for value in [*weight_values, budget, max_epochs]
    ):
        raise ValueError(
            "weights, budget and max_epochs must be given and not negative"
        )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    with working_steps(docs.sparkSession) as keep:
        doc_sizes = materialize(
            docs.groupBy("source", sample_key.alias("draw")).agg(
                F.sum(word_count).alias("size")
            )
        )
        sources = _with_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
        plan = keep(
            _with_cutoffs(
                allocate_capped_budget(sources, budget, max_epochs), doc_sizes
            )
        )
    full_epochs = F.col("repeats.whole")
    cutoff = F.col("repeats.cutoff")
    repeats = F.when(sample_key <= cutoff, full_epochs + 1).otherwise(full_epochs)
    return left_join_results(
        docs.withColumn("size", word_count), F.col("source"), plan
    ).withColumn("repeats", repeats)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as many times as `plan_mix` specifies, with its columns unchanged."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    planned = plan_mix(packed, weights, budget, max_epochs, seed)
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    ).select("row.*")


def allocate_capped_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`, allocating the budget by `weight` up to `max_epochs` times its `source_size`."""
    sources = materialize(sources)
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        remaining_budget = F.sum("source_size") * float(budget) - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = next_level


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup(sources, source_weights, ["source"], nulls_match=True).fillna(
            {"weight": 0.0}
        )
    scan_input = sources.withColumns({"is_null": F.isnull("source"), "place": F.lit(1)})
    weight_index = (F.col("running_place") - 1) % len(weights)
    return scan_in_order(scan_input, [], ["is_null", "source"], ["place"]).select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _with_cutoffs(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Return one row per source (as `key`) with a `repeats` struct.

    `whole` is the number of full epochs, and `cutoff` is the largest sample key (`draw`) that gets an extra repeat.
    """
    cumulative = lookup(
        scan_in_order(doc_sizes, ["source"], ["draw"], ["size"]),
        targets,
        ["source"],
        nulls_match=True,
    )
    remainder = F.col("target") - _count_full_epochs() * F.col("source_size")
    partial_epoch = cumulative.filter(
        F.col("running_size") - F.col("size") / 2 < remainder
    )
    cutoffs = partial_epoch.groupBy("source").agg(F.max("draw").alias("cutoff"))
    return lookup(targets, cutoffs, ["source"], nulls_match=True).select(
        F.col("source").alias("key"),
        "source_size",
        "target",
        F.struct(_count_full_epochs().alias("whole"), "cutoff").alias("repeats"),
    )


def _count_full_epochs() -> Column:
    return F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
