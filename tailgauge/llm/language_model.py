"""Score texts with a hierarchical Pitman-Yor bigram model trained on the same corpus.

The model follows Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes"
(ACL 2006): each context has a Chinese restaurant process, and all contexts share a parent
restaurant whose base distribution is uniform over the vocabulary plus one unknown word. Several
Gibbs chains sample the seating arrangement, and token probabilities are averaged across chains.

The model is unpruned and fully distributed. Tokens are shuffled once, to the bounded-size shards
that hold their contexts' restaurants, and are both sampled and scored there. Shards sample in
parallel and periodically aggregate their counts by word, as in the distributed Gibbs sampling of
Newman, Asuncion, Smyth and Welling (JMLR 2009). Hot keys (contexts and bigrams too frequent for one
shard) are spread across all shards, and their counts are aggregated as well.
"""

from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tailgauge.llm import restaurants
from tailgauge.llm.batches import sanitize_utf8
from tailgauge.llm.restaurants import ShardLayout, PitmanYor, Shard
from tailgauge.operators.joins import join_null_safe
from tailgauge.operators.lineage import materialize

_SHARD_BYTES = 16 * 2**20
_MIN_SHARDS = 8

# Above this shard count, a task processes several shards sequentially.
_MAX_TASKS = 2**15

# Per-text overhead in bytes, covering its end token and its entries in the bigram batches.
_TEXT_BYTES = 16

# A context or bigram is a hot key if it would fill this fraction of a shard. Hot keys are detected
# from a sample of _SAMPLE_BYTES per shard; the result only affects where the work runs.
_HOT_KEY_SHARE = 1 / 32
_SAMPLE_BYTES = 2**16


def score_texts(
    docs: DataFrame, trains: Column, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score the full text of every row.

    Tokens are the words, with A to Z lowercased, plus one end token. Each row of ``docs`` yields:

    - ``doc_id``, and ``held_out``, which is true if the row was not used for training.
    - ``n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``, the training total.
    - ``base_score``: the log10 probability under a unigram baseline with add-one smoothing.
    - ``score``: the log10 probability under the model, and the ``perplexity`` per token.

    A null or empty text has only the end token. Duplicate rows all count in training and get equal
    scores; ids may be null or duplicated. Without training data, every token is the unknown word
    and the scores are 0. Other columns are ignored, and empty input returns no rows.
    """
    trains = trains.eqNullSafe(True).alias("trains")
    rows = docs.select("doc_id", trains, sanitize_utf8("text").alias("text"))
    rows = rows.withColumn(
        "key", F.xxhash64("doc_id", "trains", "text").bitwiseOR(-(2**63))
    )
    layout = _plan_shard_layout(rows)

    def repartition_by_shard(df: DataFrame) -> DataFrame:
        return df.repartitionById(min(layout.shards, _MAX_TASKS), "shard")

    def sync_counts(reports: DataFrame, exchange: int) -> tuple[GroupedData, Column]:
        def aggregate(group: pa.Table) -> pa.Table:
            return restaurants.aggregate_reports(model, layout, exchange, group)

        replies = repartition_by_shard(
            repartition_by_shard(reports)
            .groupBy("shard")
            .applyInArrow(aggregate, restaurants.REPLY_SCHEMA)
        )
        totals = _sum_parent_totals(replies, model)
        return replies.withColumn("totals", totals).groupBy("shard"), totals

    def resample_seating(replies: GroupedData, exchange: int) -> DataFrame:
        return shards.cogroup(replies).applyInArrow(
            lambda bigrams, shard_replies: Shard(model, layout, bigrams).reseat(
                shard_replies, exchange
            ),
            restaurants.REPORT_SCHEMA,
        )

    # All steps form a single query plan, so every use of the shards reuses the same shuffle.
    shard_bigrams = partial(restaurants.deal, layout)
    shards = repartition_by_shard(
        rows.drop("doc_id").mapInArrow(shard_bigrams, restaurants.BIGRAM_BATCH_SCHEMA)
    ).groupBy("shard")
    reports = shards.applyInArrow(
        lambda bigrams: Shard(model, layout, bigrams).seat(), restaurants.REPORT_SCHEMA
    )
    replies, totals = sync_counts(reports, 0)
    for exchange in range(1, model.exchanges + 1):
        replies, totals = sync_counts(resample_seating(replies, exchange), exchange)
    partial_scores = shards.cogroup(replies).applyInArrow(
        lambda bigrams, shard_replies: Shard(model, layout, bigrams).score(
            shard_replies
        ),
        restaurants.PARTIAL_SCORES_SCHEMA,
    )
    scores = (
        repartition_by_shard(partial_scores)
        .groupBy("shard")
        .applyInArrow(restaurants.add_up, restaurants.SCORE_SCHEMA)
    )
    return _join_scores_to_rows(rows, scores, totals)


def _sum_parent_totals(replies: DataFrame, model: PitmanYor) -> Column:
    """Sum the parent restaurant's subtotals over all replies, as a scalar subquery."""
    # With a plain projection, Spark would re-aggregate the reports for a column-pruned shuffle.
    subtotals = replies.mapInArrow(
        lambda batches: (batch.select(["subtotals"]) for batch in batches),
        "subtotals array<long>",
    )
    sums = (F.sum(F.get("subtotals", i)) for i in range(2 * model.chains + 2))
    return subtotals.agg(F.array(*sums)).scalar()


def _plan_shard_layout(rows: DataFrame) -> ShardLayout:
    """Choose the shard count and detect hot keys (at most ``2 / _HOT_KEY_SHARE`` per shard)."""
    total_bytes = rows.agg(F.sum(F.octet_length("text") + _TEXT_BYTES)).first()[0] or 0
    num_shards = max(_MIN_SHARDS, total_bytes // _SHARD_BYTES + 1)
    stride = total_bytes // (num_shards * _SAMPLE_BYTES) + 1
    sample = rows.select("text").sample(1 / stride, seed=0)
    counts = sample.mapInArrow(restaurants.tally_hashes, "hash long, count long")
    counts = materialize(counts.groupBy("hash").agg(F.sum("count").alias("count")))
    tokens_per_shard = (counts.agg(F.sum("count")).first()[0] or 0) / 2 / num_shards
    hot_keys = counts.where(
        F.col("count") > _HOT_KEY_SHARE * tokens_per_shard
    ).toArrow()["hash"]
    return ShardLayout(num_shards, pd.Index(hot_keys.to_numpy()))


def _join_scores_to_rows(
    rows: DataFrame, scores: DataFrame, totals: Column
) -> DataFrame:
    scored = join_null_safe(rows.drop("text"), scores, ["key"]).withColumn(
        "totals", totals
    )
    train_tokens = F.element_at("totals", 1)
    vocab_size = F.element_at("totals", -1)
    base_score = F.col("log_counts") - F.col("tokens") * F.log10(
        train_tokens + vocab_size + 1
    )
    return scored.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        train_tokens.alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("tokens")).alias("perplexity"),
    )
