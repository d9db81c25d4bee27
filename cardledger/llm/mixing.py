"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source to derive a target size and a sampling rate. Each document is
emitted ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.
Only aggregates are shuffled, so even a large source stays distributed over the tasks that read it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.corpus import uniform, words, working_name
from cardledger.operators.joins import lookup_join
from cardledger.operators.lineage import materialize
from cardledger.operators.windows import row_number, sliced_window, sum_before


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.size(words(F.col("text"))).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = sliced_window(
        sources, [], [F.asc_nulls_last("source")], place=row_number()
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[(F.col("place") - 1) % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
) -> DataFrame:
    """Return ``(source, weight, source_size, target, rate)`` for every source in ``docs``.

    Allocates ``budget`` times the total corpus size in proportion to the ``(source, weight)`` rows.
    Each target is capped at ``max_repeats`` times the source's size, and the excess is
    redistributed to the other sources by weight. A document's ``size`` defaults to ``word_count``.

    Null is treated as a regular source. Multiple weights for one source are summed. A source with
    no positive weight or no words gets a target and rate of 0.
    """
    if budget < 0 or max_repeats <= 0:
        raise ValueError(
            "budget must not be negative, and max_repeats must be positive"
        )
    sizes = docs.select(
        "source", (word_count() if size is None else size).alias("source_size")
    )
    source_weights = weights.select("source", F.col("weight").cast("double"))
    sources = materialize(
        sizes.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *(
                F.greatest(F.sum(name), F.lit(0)).alias(name)
                for name in ("weight", "source_size")
            )
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)

    # Water-filling: sources reach their caps in this order. If the first k are capped, the rest
    # split the remaining budget. The true allocation per unit of weight is the maximum over all k.
    running_totals = sliced_window(
        sources.filter(weight > 0),
        [],
        [cap / weight, F.col("source")],
        full=sum_before(cap),
        spent_weight=sum_before(weight),
    )
    total_size, total_weight = (
        sources.agg(F.sum(name)).scalar() for name in ("source_size", "weight")
    )
    share = F.try_divide(
        total_size * budget - F.col("full"), total_weight - F.col("spent_weight")
    )
    max_share = running_totals.select(share.alias("share")).agg(F.max("share")).scalar()
    target = F.least(cap, weight * F.coalesce(max_share, F.lit(0.0)))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return materialize(sources.withColumn("target", target).withColumn("rate", rate))


def with_plan(docs: DataFrame, plan: DataFrame, output_col: str) -> DataFrame:
    """Left-join each source's plan as the struct ``output_col``, which is null if unmatched."""
    # Wrapping the join key in a struct makes the join null-safe.
    join_key = F.struct("source").alias("key")
    lookup = plan.select(join_key, F.struct("*").alias("plan"))
    keyed = docs.drop(output_col).select(join_key, F.struct("*").alias("row"))
    return lookup_join(keyed, lookup, ["key"], "left").select(
        "row.*", F.col("plan").alias(output_col)
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample ``docs`` at the rates from ``plan_mix``, preserving all columns.

    Sampling of the extra copy depends only on ``seed``, ``source`` and ``doc_id``, so it is
    deterministic across reruns and task retries. Rows with the same values, including null ids,
    get the same number of copies. Sources missing from the plan are dropped.
    """
    plan_col = working_name("plan")
    copy_col = working_name("copy")
    rate = F.col(plan_col)["rate"]
    has_extra_copy = uniform(F.lit(seed), "source", "doc_id") < rate - F.floor(rate)
    n_copies = F.floor(rate).cast("int") + has_extra_copy.cast("int")
    return (
        with_plan(docs, plan, plan_col)
        .withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), n_copies)))
        .drop(plan_col, copy_col)
    )
