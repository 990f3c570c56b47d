"""Additive models that score a request by summing effects from lookup tables."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.operators.joins import materialize_lookup, join_null_safe
from tailgauge.sources.files import HadoopDirectory

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus lookup tables, each with an ``effect`` keyed by its other columns.

    The tables stay distributed, so they can be as large as one row per user. Missing keys
    contribute zero, so unseen values fall back to the intercept and the remaining effects.
    """

    intercept: float
    terms: tuple[DataFrame, ...] = ()

    def plus(self, term: DataFrame) -> "AdditiveModel":
        """Return a new model with an additional effect table, which is materialized eagerly."""
        return AdditiveModel(self.intercept, (*self.terms, materialize_lookup(term)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the intercept plus each row's effects."""
        df = df.withColumn("score", F.lit(self.intercept))
        for term in self.terms:
            join_keys = [name for name in term.columns if name != "effect"]
            df = (
                join_null_safe(df, term, join_keys, "left")
                .withColumn("score", F.col("score") + F.coalesce("effect", F.lit(0.0)))
                .drop("effect")
            )
        return df

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model to a new location."""
        model_dir = HadoopDirectory(spark, location)
        for index, term in enumerate(self.terms):
            term.write.parquet(model_dir.path(f"term-{index}"))
        metadata = {"intercept": self.intercept, "terms": len(self.terms)}
        model_dir.create_text(_METADATA_FILE, json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "AdditiveModel":
        """Load a saved model from ``location``."""
        model_dir = HadoopDirectory(spark, location)
        metadata = json.loads(model_dir.read_text(_METADATA_FILE))
        paths = (model_dir.path(f"term-{index}") for index in range(metadata["terms"]))
        return cls(metadata["intercept"], tuple(map(spark.read.parquet, paths)))
