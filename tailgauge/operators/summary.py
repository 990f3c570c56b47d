"""Grouped summaries that combine mergeable aggregates with exact percentiles.

The algorithm is the same at any scale and takes at most two scans for any number of groupings.
The first pre-aggregates rows by the keys and the logarithmic bucket of a percentile column.
Mergeable measures and histograms are rolled up from that result, including for coarser groupings.
The second reads only the values in buckets that contain a target rank.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.buckets import signed_bucket
from tailgauge.operators.grains import Grains, explode_grains, get_grain_keys
from tailgauge.operators.lineage import materialize
from tailgauge.operators.mergeable import (
    Mergeable,
    PartialAggregate,
    merge_partials,
    of_rows,
)
from tailgauge.operators.quantiles import quantiles_from_counts

# A KLL sketch of this size is exact up to this many values. Beyond that its error is random, and a
# rank error of 1 in 10,000 is many standard deviations out.
_KLL_SIZE = 50_000


@dataclass(frozen=True)
class Percentile:
    """A nearest-rank percentile: the value of ``column`` at rank ``ceil(fraction * n)``."""

    column: str
    fraction: float
    decimals: int | None = None

    def rounded(self, value: Column) -> Column:
        """Round the value to ``decimals`` places, if set."""
        return value if self.decimals is None else F.round(value, self.decimals)

    def sketched(self) -> Mergeable:
        """Return a fixed-size KLL sketch estimate for streams, which cannot be scanned twice."""
        name = f"_sketch_{self.column}"
        sketch = F.kll_sketch_agg_double(F.col(self.column).cast("double"), _KLL_SIZE)
        partial = PartialAggregate(
            sketch, lambda sketches: F.kll_merge_agg_double(sketches, _KLL_SIZE)
        )
        value = self.rounded(
            F.kll_sketch_get_quantile_double(name, F.lit(self.fraction))
        )
        return Mergeable(
            {name: partial}, F.when(F.kll_sketch_get_n_double(name) > 0, value)
        )


Measures = Mapping[str, Mergeable | Percentile]
Keys = tuple[str, ...]


def summarize(df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Return one row per group with the keys and the named measures, in the order given."""
    if _get_percentile_measures(measures):
        return _aggregate_groupings(df, {tuple(keys): measures}).select(
            *keys, *measures
        )
    return (
        df.groupBy(*keys)
        .agg(*of_rows(get_partial_aggregates(measures)))
        .select(*keys, *finalize_measures(measures))
    )


def summarize_groupings(
    df: DataFrame, groupings: Mapping[Keys, Measures]
) -> dict[Keys, DataFrame]:
    """Eagerly compute one summary per grouping. Measures that share a name must be identical."""
    combined = materialize(_aggregate_groupings(df, groupings))
    return {
        keys: combined.filter(F.col("grain") == _format_grain_name(keys)).select(
            *keys, *measures
        )
        for keys, measures in groupings.items()
    }


def get_partial_aggregates(measures: Measures) -> dict[str, PartialAggregate]:
    """Return the partial aggregates of all non-percentile measures."""
    mergeable = (
        measure for measure in measures.values() if isinstance(measure, Mergeable)
    )
    return {
        name: partial
        for measure in mergeable
        for name, partial in measure.parts.items()
    }


def finalize_measures(measures: Measures) -> list[Column]:
    """Return expressions that compute all non-percentile measures from their partial aggregates."""
    return [
        m.value.alias(name) for name, m in measures.items() if isinstance(m, Mergeable)
    ]


def _get_percentile_measures(measures: Measures) -> dict[str, Percentile]:
    return {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Percentile)
    }


def _get_percentile_columns(measures: Measures) -> list[str]:
    return list(
        dict.fromkeys(
            percentile.column
            for percentile in _get_percentile_measures(measures).values()
        )
    )


def _format_grain_name(keys: Keys) -> str:
    return f"({','.join(keys)})"


@dataclass
class _AggregationLayer:
    """A pre-aggregation by keys and an optional bucketed column, and the grains derived from it."""

    keys: Sequence[str]
    column: str | None
    ranked_by: list[str] = field(default_factory=list)
    summed_by: list[str] = field(default_factory=list)


def _aggregate_groupings(
    df: DataFrame, groupings: Mapping[Keys, Measures]
) -> DataFrame:
    """Aggregate all groupings into one DataFrame, with ``grain`` identifying each grouping."""
    measures = {
        name: m for requested in groupings.values() for name, m in requested.items()
    }
    partials = get_partial_aggregates(measures) | {
        "_size": PartialAggregate(F.count(F.lit(1)))
    }
    percentiles = _get_percentile_measures(measures)
    # Copy the keys: grains that omit a key set it to null, but a measure may need the original.
    grains = {
        _format_grain_name(keys): [f"_key_{key}" for key in keys] for keys in groupings
    }
    keys = {key: key.removeprefix("_key_") for key in get_grain_keys(grains)}
    layers = _plan_layers(
        grains,
        {
            _format_grain_name(k): _get_percentile_columns(m)
            for k, m in groupings.items()
        },
    )

    values = _explode_layers(df, keys, layers)
    bucket_aggs = materialize(
        values.groupBy("_layer", *keys, "_bucket").agg(*of_rows(partials))
    )
    rollup_input = explode_grains(bucket_aggs, grains).filter(
        _is_grain_in_layer([layer.summed_by for layer in layers])
    )
    if () in groupings:
        # A global aggregation must return one row even when the input is empty.
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(_format_grain_name(())).alias("grain")
        )
        rollup_input = rollup_input.unionByName(placeholder, allowMissingColumns=True)
    if percentiles:
        quantiles = _compute_percentiles(
            values, bucket_aggs, grains, layers, percentiles
        )
        rollup_input = rollup_input.unionByName(quantiles, allowMissingColumns=True)
    return (
        rollup_input.groupBy("grain", *keys)
        .agg(
            *merge_partials(partials),
            *(F.max(name).alias(name) for name in percentiles),
        )
        .select("grain", *keys, *percentiles, *finalize_measures(measures))
        .withColumnsRenamed(keys)
    )


def _plan_layers(
    grains: Grains, percentile_cols: Mapping[str, Sequence[str]]
) -> list[_AggregationLayer]:
    """Create layers for the finest grains first, reusing them to roll up coarser grains."""
    layers = []

    def get_or_create_layer(
        keys: Sequence[str], column: str | None
    ) -> _AggregationLayer:
        for layer in layers:
            if set(keys) <= set(layer.keys) and column in (None, layer.column):
                return layer
        layers.append(_AggregationLayer(keys, column))
        return layers[-1]

    for grain, keys in sorted(grains.items(), key=lambda item: -len(item[1])):
        for column in percentile_cols[grain]:
            get_or_create_layer(keys, column).ranked_by.append(grain)
        get_or_create_layer(keys, None).summed_by.append(grain)
    return layers


def _explode_layers(
    df: DataFrame, keys: Mapping[str, str], layers: list[_AggregationLayer]
) -> DataFrame:
    """Replicate each row per ``_layer`` index, adding its keys, ``_value`` and ``_bucket``."""

    def build_struct(index: int, layer: _AggregationLayer) -> Column:
        value = (F.col(layer.column) if layer.column else F.lit(None)).cast("double")
        key_cols = (
            F.when(F.lit(key in layer.keys), F.col(keys[key])).alias(key)
            for key in keys
        )
        value_cols = (value.alias("_value"), signed_bucket(value).alias("_bucket"))
        return F.struct(F.lit(index).alias("_layer"), *key_cols, *value_cols)

    return df.select(
        "*", F.inline(F.array(*(build_struct(*entry) for entry in enumerate(layers))))
    )


def _compute_percentiles(
    values: DataFrame,
    bucket_aggs: DataFrame,
    grains: Grains,
    layers: list[_AggregationLayer],
    percentiles: Mapping[str, Percentile],
) -> DataFrame:
    """Return one row per group and source column, with only that column's percentiles populated."""
    layer_grains = {
        grain: ["_layer", *grains[grain]]
        for layer in layers
        for grain in layer.ranked_by
    }
    bucket_keys = [*get_grain_keys(layer_grains), "_bucket"]
    quantiles = quantiles_from_counts(
        values.select(*bucket_keys, "_value"),
        bucket_aggs.filter(F.col("_bucket").isNotNull()).select(*bucket_keys, "_size"),
        layer_grains,
        {name: percentile.fraction for name, percentile in percentiles.items()},
        _is_grain_in_layer([layer.ranked_by for layer in layers]),
    )
    column = F.lit([layer.column for layer in layers])[F.col("_layer")]
    exprs = {
        n: F.when(column == p.column, p.rounded(F.col(n)))
        for n, p in percentiles.items()
    }
    return quantiles.withColumns(exprs)


def _is_grain_in_layer(grains_by_layer: list[list[str]]) -> Column:
    """Check whether a row's grain is listed for its layer."""
    predicate = F.lit(False)
    for index, grains in enumerate(grains_by_layer):
        predicate |= (F.col("_layer") == index) & F.col("grain").isin(grains)
    return predicate
