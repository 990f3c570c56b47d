"""Named queries that run the corpus operators on a data directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.llm import mixing, pieces
from tailgauge.llm.columns import in_fold, null_to_empty, word_count
from tailgauge.llm.jaccard_join import cluster_near_duplicates
from tailgauge.llm.language_model import score_texts
from tailgauge.llm.licenses import scan_licenses
from tailgauge.llm.neighbours import nearest_neighbours
from tailgauge.llm.secrets import BASE_RULES, scan_secrets
from tailgauge.llm.token_counts import count_tokens
from tailgauge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tailgauge.sources.tables import get_table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)
TOXIC_FROM = 0.7
QUERY_EVERY = 100

# Documents held out from each model's training, as (number of folds, held-out fold).
LANGUAGE_MODEL_HOLDOUT = (7, 2)
TOXICITY_HOLDOUT = (3, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their strictest terms and the matching sentence ids."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability and perplexity with a model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    return score_texts(docs, trains=~in_fold("doc_id", *LANGUAGE_MODEL_HOLDOUT))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for every hundredth vector."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on 2/3 of the labelled documents, holding out the rest for evaluation."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    train_labels_df = labels_df.filter(~in_fold("doc_id", *TOXICITY_HOLDOUT))
    return fit_toxicity(read_corpus_table(spark, data_dir), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest labelled example."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    nearest = F.get("evidence", 0)
    return scored_df.select(
        "doc_id",
        in_fold("doc_id", *TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def mixing_rates(docs: DataFrame) -> DataFrame:
    """Compute per-source sampling rates that apply ``SOURCE_WEIGHTS`` and preserve corpus size."""
    return mixing.compute_sampling_rates(
        docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir)
    sampled_df = mixing.sample_copy_counts(docs, mixing_rates(docs)).withColumn(
        "size", word_count("text")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def encoding_digests() -> list[Column]:
    """Return the token count and checksum columns used to verify ``round_trip`` output."""
    ids_string = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's SentencePiece ids (including EOS) and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    encoded_df = pieces.round_trip(docs, tokenizer_file(PIECE_MODEL), end=True)
    return encoded_df.select("doc_id", *encoding_digests())


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a checksum."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
