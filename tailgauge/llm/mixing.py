"""Mix sources to target weights by upsampling or downsampling their documents.

Each source's sampling rate is its share of the word budget divided by its total size. A document
gets ``floor(rate)`` copies, plus one more if its hash falls below the fractional part of the rate.
Sizes are partially aggregated before the shuffle and rates are looked up map-side, so even a very
large source stays distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.llm.columns import named, unique_column_name, expand_struct, word_count
from tailgauge.operators.joins import materialize_lookup, join_null_safe
from tailgauge.operators.lineage import materialize

_DRAW_BITS = 53


def round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    position_cols = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    numbered = materialize(sorted_sources.withColumns(position_cols))
    partition_stats = numbered.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("row").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    offsets = partition_stats.select(
        "part", (preceding_rows - F.col("first")).alias("shift")
    )
    weight_index = ((F.col("row") + F.col("shift")) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return numbered.join(materialize_lookup(offsets), "part").select(
        "source", weight.alias("weight")
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Compute ``source_size`` and ``target`` (in words) and the sampling ``rate`` per ``source``.

    The budget is ``budget_share`` of the total word count, allocated by ``weights`` (source,
    weight). Each source is capped at ``max_rate`` times its size, and the excess is redistributed
    to the others by weight. Null is treated as a regular source. A source with no words or no
    positive weight gets a target of 0, and one with duplicate weights uses the maximum.
    """
    if budget_share < 0 or max_rate <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_rate must be positive"
        )
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_null_safe(sizes, weights, ["source"], "left").withColumns(
            {
                "weight": F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)),
                "ceiling": F.col("source_size") * float(max_rate),
            }
        )
    )
    target = F.least(
        "ceiling", F.col("weight") * _words_per_weight(sources, budget_share)
    )
    rate = F.least(
        F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(max_rate))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _words_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Compute the words allocated per unit of weight by water-filling.

    The level is raised until the sources still below their caps absorb the remaining budget.
    """
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("ceiling")
        capped_words = F.zeroifnull(F.sum(F.when(is_capped, F.col("ceiling"))))
        remaining_budget = F.sum("source_size") * float(budget_share) - capped_words
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        [next_level] = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def sample_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's sampled ``copies`` and its source's ``source_size`` and ``target``.

    The random draw depends only on the seed, id and text, so reruns are deterministic and duplicate
    rows get the same count. Null ids and texts are sampled like any other value; a source without a
    rate gets no copies. Empty input returns no rows.
    """
    sampled, draw_col = _with_draw(docs, rates, seed)
    return expand_struct(sampled, F.col(draw_col)).drop(draw_col)


def resample_corpus(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged per ``sample_copy_counts``."""
    sampled, draw_col = _with_draw(docs, rates, seed)
    repeats = F.explode(F.array_repeat(F.lit(True), F.col(draw_col)["copies"]))
    return sampled.withColumn(draw_col, repeats).drop(draw_col)


def _with_draw(docs: DataFrame, rates: DataFrame, seed: int) -> tuple[DataFrame, str]:
    draw_col = unique_column_name(docs, "draw")
    source_info = F.col(draw_col)
    rate_struct = F.struct("source", "source_size", "target", "rate")
    lookup = materialize_lookup(rates.select(rate_struct.alias(draw_col)))
    joined = docs.join(
        lookup, F.col("source").eqNullSafe(source_info["source"]), "left"
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    rate = F.zeroifnull(source_info["rate"])
    copies = F.floor(rate).cast("int") + (hash_bits / 2**_DRAW_BITS < rate % 1).cast(
        "int"
    )
    draw = F.struct(
        source_info["source_size"].alias("source_size"),
        source_info["target"].alias("target"),
        copies.alias("copies"),
    )
    return joined.select(*map(named, docs.columns), draw.alias(draw_col)), draw_col
