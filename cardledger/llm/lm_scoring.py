"""Score documents with a stored Katz model.

The job's stages follow the backoff recursion. Each token is routed to the shard of its longest
n-gram and scored there if that n-gram was seen in training. Otherwise its history's backoff weight
is applied and it is routed, minus the oldest word, to a shard of the next lower order. Only these
misses are shuffled again, and the most frequent n-grams are scored map-side, so hot keys cannot
skew a shard.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import batches, ngrams, parcels
from cardledger.llm.katz import KatzModel, Level, Shard
from cardledger.llm.parcels import ShardMessage
from cardledger.operators.lineage import materialize

# Additional message kinds, ordered after those of the model:
_TOKENS = 10  # the words of each n-gram to score, and its document id
_COSTS = 11  # document ids and their partial costs

# Costs are fixed-point negative log10 probabilities in this unit, so sums are order-independent.
_COST_UNIT = 2.0**-32
_BUNDLE = 1 << 19
# Each document's costs are summed on one reducer. Fewer reducers than shards give larger messages.
_SHARDS_PER_REDUCER = 4


def _compute_document_costs(
    doc_ids: np.ndarray, probabilities: np.ndarray
) -> list[np.ndarray]:
    """Return ``(doc_id, cost)`` arrays with one element per consecutive run of a document id."""
    starts = batches.run_starts(doc_ids)
    costs = np.rint(np.log10(probabilities) / -_COST_UNIT).astype(np.int64)
    return [doc_ids[starts], np.add.reduceat(costs, starts)]


def _partition_costs(
    costs: Sequence[np.ndarray], n_shards: int
) -> Iterator[ShardMessage]:
    reducers = (
        batches.mix64(costs[0]) % math.ceil(n_shards / _SHARDS_PER_REDUCER)
    ).view(np.int64)
    return parcels.partition_by_shard(reducers, n_shards, _COSTS, costs)


def _aggregate_costs(
    shard: int, received: Iterator[ShardMessage]
) -> Iterator[ShardMessage]:
    """Sum the costs of each document assigned to this shard. Other messages pass through."""
    for kind, group in itertools.groupby(received, lambda message: message.kind):
        for columns in parcels.concat_in_chunks(group, _BUNDLE):
            yield ShardMessage(
                shard, kind, ngrams.sum_by_key(columns) if kind == _COSTS else columns
            )


def _route_ngrams(
    level: Level, grams: ngrams.Ngrams, doc_ids: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each n-gram's shard, and the costs of frequent n-grams, which skip the shuffle."""
    layout, (histories, keys) = level.layout, ngrams.compute_ngram_keys(grams)
    frequent_rows = np.flatnonzero(level.frequent.find(keys) >= 0)
    (counts,) = ngrams.look_up(
        level.frequent, keys[frequent_rows], level.frequent_counts
    )
    (totals,) = ngrams.look_up(
        layout.split, histories[frequent_rows], level.split_totals
    )
    shards = layout.shard_of(histories, keys)
    shards[frequent_rows] = parcels.NO_SHARD
    return shards, _compute_document_costs(
        doc_ids[frequent_rows], level.discounted(counts) / totals
    )


def _score_order(
    levels: Sequence[Level], shard: int, received: Iterator[ShardMessage]
) -> Iterator[ShardMessage]:
    """Run one step of the backoff recursion on one shard of the highest order in ``levels``."""
    level = levels[-1]
    table = Shard(levels[-1])
    n_shards = levels[-1].layout.n_shards
    for kind, group in itertools.groupby(received, lambda message: message.kind):
        if kind == _TOKENS:
            for *grams, doc_ids in parcels.concat_in_chunks(group, _BUNDLE):
                counts, totals, backoffs = table.find(grams)
                is_unseen = counts == 0
                seen_probs = level.discounted(counts) / np.maximum(totals, 1)
                costs = _compute_document_costs(
                    doc_ids, np.where(is_unseen, backoffs, seen_probs)
                )
                if len(levels) > 1:
                    unseen_rows = np.flatnonzero(is_unseen)
                    *suffixes, doc_ids = (
                        column.take(unseen_rows) for column in (*grams[1:], doc_ids)
                    )
                    shards, frequent_costs = _route_ngrams(
                        levels[-2], suffixes, doc_ids
                    )
                    yield from parcels.partition_by_shard(
                        shards, n_shards, _TOKENS, [*suffixes, doc_ids]
                    )
                    costs = list(map(np.append, costs, frequent_costs))
                yield from _partition_costs(costs, n_shards)
        elif kind == _COSTS:
            yield from _aggregate_costs(shard, group)
        else:
            table.load(*group)


def _compute_log_probabilities(
    texts: DataFrame, model: KatzModel, passes: int
) -> DataFrame:
    """Return ``(doc_id, score)``, where ``score`` is the document's log10 probability."""
    levels = model.levels
    codebook = model.codebook
    n_shards = model.n_shards
    shards_per_pass = math.ceil(n_shards / passes)

    def route_tokens(
        pass_index: int, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ShardMessage]:
        for chunk, tokens, offsets in ngrams.tokenize_chunks(record_batches):
            grams = ngrams.extract_ngrams(codebook.encode(tokens), offsets, len(levels))
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
            shards, frequent_costs = _route_ngrams(levels[-1], grams, doc_ids)
            shards = np.where(
                shards // shards_per_pass == pass_index, shards, parcels.NO_SHARD
            )
            yield from parcels.partition_by_shard(
                shards, n_shards, _TOKENS, [*grams, doc_ids]
            )
            if pass_index == 0:
                yield from _partition_costs(frequent_costs, n_shards)

    def score_at_order(
        order: int, messages: DataFrame, table: DataFrame, n_active_shards: int
    ) -> DataFrame:
        score_shard = functools.partial(_score_order, levels[:order])
        return parcels.map_shards(
            messages, n_shards, score_shard, table, order < len(levels), n_active_shards
        )

    def sum_costs(messages: DataFrame) -> DataFrame:
        return parcels.map_shards(messages, n_shards, _aggregate_costs, light=True)

    def score_highest_order(pass_index: int) -> DataFrame:
        tokens = texts.mapInArrow(
            lambda partition: parcels.to_batches(route_tokens(pass_index, partition)),
            parcels.SCHEMA,
        )
        table = model.tables[-1].filter(
            F.floor(F.col("shard") / shards_per_pass) == pass_index
        )
        # Aggregate first: many shards yield nearly one cost per token, too many to materialize.
        return materialize(
            sum_costs(score_at_order(len(levels), tokens, table, shards_per_pass))
        )

    def unpack(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for costs in parcels.concat_in_chunks(
            parcels.from_batches(record_batches), _BUNDLE
        ):
            yield pa.record_batch(ngrams.sum_by_key(costs), ["doc_id", "cost"])

    pass_indices = range(math.ceil(n_shards / shards_per_pass))
    messages = functools.reduce(DataFrame.union, map(score_highest_order, pass_indices))
    for order in range(len(levels) - 1, 0, -1):
        messages = score_at_order(order, messages, model.tables[order - 1], n_shards)
    costs = sum_costs(messages).repartition("shard")
    score = (-F.sum("cost") * _COST_UNIT).alias("score")
    return (
        costs.mapInArrow(unpack, "doc_id long, cost long").groupBy("doc_id").agg(score)
    )


def _compute_word_statistics(texts: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score)``. Only rare words need a join."""
    codebook = model.codebook
    common_counts = model.common_counts

    def split_common_and_rare(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_log_counts = np.log10(common_counts + 1)
        for chunk, tokens, offsets in ngrams.tokenize_chunks(record_batches):
            codes = codebook.encode(tokens)
            is_rare = codes < 0
            codes = np.maximum(codes, ngrams.START)
            rare_offsets = batches.lengths_to_offsets(
                batches.segment_sums(is_rare, offsets)
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": batches.segment_sums(common_counts[codes] > 0, offsets),
                "logs": batches.segment_sums(common_log_counts[codes], offsets),
                "rare": batches.to_lists(tokens[is_rare], rare_offsets),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, n_known long, logs double, rare array<long>"
    common_stats = materialize(texts.mapInArrow(split_common_and_rare, schema))
    rare_stats = (
        common_stats.select("doc_id", F.explode("rare").alias("word"))
        .join(model.words, "word")
        .select("doc_id", F.lit(0), F.lit(1), F.log10(F.col("count") + 1))
    )
    base_score = F.sum("logs") - F.sum("n_tokens") * F.log10(
        F.lit(model.n_tokens + model.n_words + 1)
    )
    sums = (F.sum(name).alias(name) for name in ("n_tokens", "n_known"))
    return (
        common_stats.drop("rare")
        .union(rare_stats)
        .groupBy("doc_id")
        .agg(*sums, base_score.alias("base_score"))
    )


def score_documents(
    docs: DataFrame, model: KatzModel, passes: int | None = None
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each document.

    ``score`` is the log10 probability of the full ``text`` under the model. ``base_score`` is the
    same under an add-one smoothed unigram baseline, and ``n_known`` counts tokens seen in training.

    The highest-order shards are processed in ``passes`` passes. Each pass rereads the texts and
    needs only its share of the shuffle disk space. The result does not depend on the pass count,
    which defaults to two, three from 256 shards, and one more for each further eightfold increase.

    Null text is treated as empty, so it has only the end token. Rows with a null id are dropped,
    rows with the same id are aggregated into one document, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    passes = passes or max(2, model.n_shards.bit_length() // 3)
    with parcels.exchanging(docs.sparkSession):
        scores = materialize(_compute_log_probabilities(texts, model, passes))
        statistics = _compute_word_statistics(texts, model)
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return statistics.join(scores, "doc_id").withColumn("perplexity", perplexity)
