"""Mix data sources according to weights that vary over the course of training.

Each source's weight is specified at evenly spaced points from the start of training to the end and
is linearly interpolated between them. Its integral is the source's cumulative demand, scaled to end
at the source's target size. The source's documents are shuffled with a seed and repeated for each
epoch, and each is scheduled at the position where cumulative demand reaches its midpoint. Sorting
by that position interleaves the sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.llm.columns import pack_row, unpack_row
from siteroster.scaling.joins import skew_join
from siteroster.scaling.ordering import OrderedGroups, with_position
from siteroster.workspace import stage


@dataclass(frozen=True)
class Mix:
    """The training order and per-document usage statistics.

    ``draws`` has one row per use of a document: ``doc_id, source, size, epoch``, its scheduled
    ``position`` in training (0 to 1), and its 0-based ``step`` in the training order.

    ``documents`` has one row per input row: ``doc_id, source, size``, its source's ``source_size``
    and ``target``, the total size ``taken`` across all its draws, and the ``steps`` of those draws.
    """

    draws: DataFrame
    documents: DataFrame


def mix_sources(
    documents: DataFrame,
    schedule: DataFrame,
    size: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    carry: Sequence[str] = (),
) -> Mix:
    """Mix ``documents`` using a ``schedule`` of ``source`` and ``weights`` (an array over time).

    A budget of ``share`` times the total ``size`` is allocated to sources by mean weight. Each
    source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the
    others by weight. Documents are never split, so a source misses its target by at most half a
    document. The result is deterministic.

    A null source is treated as a regular source. Null, negative and missing weights count as 0, a
    single weight is constant, and the maximum is used if a source has several schedule rows.
    Documents with a zero or null size are never drawn. Duplicate rows and rows with null ids are
    separate documents. Ties in position are broken by source and id. Empty input gives an empty mix.
    """
    sized_df = stage(
        documents.select(
            pack_row(["source", *carry]),
            F.struct("source").alias("origin"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    sources_df = _with_targets(_source_stats(sized_df, schedule), share, max_epochs)
    shuffle_order = [F.xxhash64(F.lit(seed), "row.doc_id"), "row.doc_id", "size"]
    ordered_groups = OrderedGroups.of(
        sized_df.filter("size > 0"), ["origin"], shuffle_order
    ).with_total_before("before", F.col("size"))
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size") / 2
    )
    scheduled_df = (
        skew_join(ordered_groups.rows, sources_df, ["origin"])
        .withColumn(
            "epoch", F.explode(F.lit(list(range(max_epochs))).cast("array<int>"))
        )
        .filter(midpoint < F.col("target"))
        .withColumn("position", _inverse_cumulative_demand(midpoint / F.col("target")))
        .select("row", "row_no", "size", "epoch", "position")
    )
    draws_df = with_position(
        scheduled_df, "step", [], ["position", "row.source", "row.doc_id"]
    )

    usage_df = draws_df.groupBy("row_no").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("step")).alias("steps"),
    )
    doc_stats_df = skew_join(
        sized_df.join(usage_df, "row_no", "left"), sources_df, ["origin"]
    ).withColumns(
        {"taken": F.zeroifnull("taken"), "steps": F.coalesce("steps", F.array())}
    )
    return Mix(
        unpack_row(draws_df, "size", "epoch", "position", "step"),
        unpack_row(doc_stats_df, "size", "source_size", "target", "taken", "steps"),
    )


def ramp_schedule(documents: DataFrame, mean_weights: Sequence[float]) -> DataFrame:
    """Build a schedule that starts uniform and ramps linearly towards the higher-weighted sources.

    ``mean_weights`` is assigned round-robin to the sources in code point order, nulls last.
    """
    sources_df = documents.select("source").distinct()
    ranked_df = with_position(sources_df, "rank", [], [F.asc_nulls_last("source")])
    mean = F.get(
        F.lit([float(weight) for weight in mean_weights]),
        (F.col("rank") % len(mean_weights)).cast("int"),
    )
    initial_weight = F.lit(float(min(mean_weights)))
    return ranked_df.select(
        "source", F.array(initial_weight, 2 * mean - initial_weight).alias("weights")
    )


def _source_stats(sized_df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute each source's size, ``weights``, cumulative ``demand`` and mean ``weight``."""
    weights_df = schedule.groupBy(F.struct("source").alias("origin")).agg(
        F.max(F.col("weights").cast("array<double>")).alias("given")
    )
    padded_weights = F.when(F.size("given") > 1, F.col("given")).otherwise(
        F.array_repeat(F.get("given", 0), 2)
    )
    weights = F.col("weights")
    demand = F.aggregate(
        F.sequence(F.lit(1), F.size(weights) - 1),
        F.array(F.lit(0.0)),
        lambda acc, k: F.array_append(
            acc, acc[k - 1] + (weights[k - 1] + weights[k]) / 2
        ),
    )
    return stage(
        sized_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights_df, "origin", "left")
        .withColumn(
            "weights",
            F.transform(padded_weights, lambda weight: F.greatest(weight, F.lit(0.0))),
        )
        .withColumn("demand", demand)
        .withColumn("weight", F.element_at("demand", -1) / (F.size(weights) - 1))
        .drop("given")
    )


def _with_targets(sources_df: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` size using water-filling.

    The size allocated per unit of weight is increased until no additional source reaches its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight, num_capped = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
            F.count_if(is_capped),
        ).first()
        if next_size_per_weight is None or num_capped <= prev_num_capped:
            return sources_df.withColumn(
                "target", F.least(cap, weight * size_per_weight)
            )
        size_per_weight = next_size_per_weight
        prev_num_capped = num_capped


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the position (0 to 1) at which cumulative demand reaches ``fraction`` of its total."""
    demand = F.col("demand")
    weights = F.col("weights")
    target_demand = fraction * F.element_at(demand, -1)
    segment = F.size(F.filter(demand, lambda x: x < target_demand)) - 1
    remainder = target_demand - demand[segment]
    weight = weights[segment]
    slope = weights[segment + 1] - weight
    # Solve weight * x + slope * x**2 / 2 = remainder, in a form that is also valid for zero slope.
    offset = (
        2
        * remainder
        / (weight + F.sqrt(F.greatest(weight**2 + 2 * slope * remainder, F.lit(0.0))))
    )
    return (segment + offset) / (F.size(weights) - 1)
