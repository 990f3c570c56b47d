"""Convert raw documents into a tokenized training mix in five stages.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage is checkpointed as Parquet in a shared directory, so losing an executor only recomputes
its partitions of the current stage. All stages except the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.llm import mixing, pieces, queries
from tailgauge.llm.columns import null_to_empty, unique_column_name
from tailgauge.llm.jaccard_join import drop_near_duplicates
from tailgauge.llm.secrets import mask_secrets
from tailgauge.llm.toxicity import drop_toxic
from tailgauge.sources.files import create_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, based on the labelled examples in ``sf_dir``.

    Null and empty texts are kept. If there is no training data, all documents are kept.
    """
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates.

    Repeated rows count as duplicates, and all null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` to match. All rows and null values are preserved."""
    original_length_col = unique_column_name(docs, "original")
    length = F.length(null_to_empty("text"))
    masked = mask_secrets(docs.withColumn(original_length_col, length))
    return masked.withColumn(
        "n_chars", F.col("n_chars") + length - F.col(original_length_col)
    ).drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Null is a separate source."""
    return mixing.resample_corpus(docs, queries.mixing_rates(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with checksums of the ids and the decoded text.

    Null or empty text encodes to just the end-of-sequence token.
    """
    encoded = pieces.round_trip(
        docs, queries.tokenizer_file(queries.PIECE_MODEL), end=True
    )
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", *queries.encoding_digests()
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    checkpoint_dir = create_scratch_dir(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
