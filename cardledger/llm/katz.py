"""Fit a Katz backoff model and store it in tables partitioned by n-gram history.

Based on Katz, "Estimation of Probabilities from Sparse Data" (1987):

    P(w | h) = d(c(h w)) * c(h w) / c(h)    if h w was seen,
             = a(h) * P(w | h')             otherwise, where h' is h without its oldest word.

``d`` is the Good-Turing discount, and the backoff weight ``a(h)`` normalises P(w | h) to sum to 1.
The leftover probability mass of the empty history goes to unknown words. A history whose n-grams
are all undiscounted would have no leftover mass, so its count is incremented by one.

No n-grams or words are pruned. A history that is too frequent for one shard is split across shards
by the predicted word, and only its three partial sums are aggregated.
"""

import dataclasses
import itertools
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import ngrams, parcels
from cardledger.llm.keys import KeyIndex, first_occurrence_indices, factorize
from cardledger.llm.ngrams import Codebook, ShardLayout
from cardledger.llm.parcels import ShardMessage
from cardledger.operators.lineage import new_scratch_path
from cardledger.sources.files import Folder

# Message kinds and their columns, in the order a shard must process them:
COUNTS = 0  # the words of each n-gram, and its count
BACKOFFS = (
    1  # for each history, in order of appearance in COUNTS: c(h), and a(h) as a double
)
FREQUENT = 2  # the keys and counts of the most frequent n-grams
COUNT_OF_COUNTS = 3  # small counts, and the number of n-grams with each count
LOOKUP_REQUEST = (
    4  # n-grams requested by a shard of the next order, and the requesting shard
)
LOOKUP_RESPONSE = (
    5  # their n-gram counts, their history counts, and the responding shard
)
SPLIT_SUMS = 6  # the keys of split histories, and one shard's partial sums for them

# Upper bounds on the words that get short codes, and on the frequent n-grams per order.
MAX_COMMON_WORDS = 1 << 19
MAX_FREQUENT_GRAMS = 1 << 20


@dataclass(frozen=True)
class Level:
    """Metadata for one order, sent to every task. Its size is bounded by ``MAX_FREQUENT_GRAMS``."""

    layout: ShardLayout
    discounts: np.ndarray
    frequent: KeyIndex
    frequent_counts: np.ndarray
    split_totals: np.ndarray | None = None
    split_backoffs: np.ndarray | None = None

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, d(c) * c."""
        return counts * self.discounts.take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """The stored ``(word, count)`` table, plus a level and a stored table for each order from 1."""

    words: DataFrame
    n_tokens: int
    n_words: int
    common_counts: np.ndarray
    codebook: Codebook
    tokens_per_shard: int
    levels: tuple[Level, ...] = ()
    tables: tuple[DataFrame, ...] = ()

    @property
    def n_shards(self) -> int:
        """The number of shards in each table."""
        return max(1, math.ceil(self.n_tokens / self.tokens_per_shard))

    @property
    def frequent_count(self) -> int:
        """The count above which an n-gram is frequent and, as a history, is split across shards."""
        return max(self.tokens_per_shard // 16, self.n_tokens // MAX_FREQUENT_GRAMS, 1)


class Shard:
    """An in-memory shard of the table for one n-gram order."""

    def __init__(self, level: Level) -> None:
        self.level = level
        self.grams = KeyIndex(np.empty(0, np.uint64))
        self.counts = np.empty(0, np.int64)
        self.histories = level.layout.split
        self.totals = level.split_totals
        self.backoffs = level.split_backoffs

    def load(self, message: ShardMessage) -> None:
        """Load the shard's COUNTS or BACKOFFS message. COUNTS must be loaded first."""
        if message.kind == COUNTS:
            histories, keys = ngrams.compute_ngram_keys(message.columns[:-1])
            self.grams, self.counts = KeyIndex(keys), message.columns[-1]
            self.histories = KeyIndex(histories.take(factorize(histories)[1]))
            return
        # A shard has only partial values for a split history, or none, so use the global values.
        level = self.level
        is_unsplit = self.level.layout.split.find(self.histories.keys) < 0
        totals, backoffs = (column[is_unsplit] for column in message.columns)
        self.histories = KeyIndex(
            np.append(self.histories.keys[is_unsplit], level.layout.split.keys)
        )
        self.totals = np.append(totals, level.split_totals)
        self.backoffs = np.append((~backoffs).view(float), level.split_backoffs)

    def find(self, grams: ngrams.Ngrams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up c(h w), c(h) and a(h) for each n-gram. An unseen history has a(h) = 1."""
        histories, keys = ngrams.compute_ngram_keys(grams)
        totals, backoffs = ngrams.look_up(
            self.histories, histories, self.totals, self.backoffs
        )
        (counts,) = ngrams.look_up(self.grams, keys, self.counts)
        return counts, totals, np.where(totals > 0, backoffs, 1.0)


def _normalise(
    totals: np.ndarray, discount_mass: np.ndarray, lower: np.ndarray
) -> list[np.ndarray]:
    """Compute c(h) and a(h) from per-history sums of counts, discount mass and P(w | h')."""
    pseudocount = discount_mass == 0
    return [
        totals + pseudocount,
        (discount_mass + pseudocount) / (totals + pseudocount) / (1 - lower),
    ]


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_chunks = (
            tokens for _, tokens, _ in ngrams.tokenize_chunks(record_batches)
        )
        while chunks := list(itertools.islice(token_chunks, 8)):
            words, counts = np.unique(np.concatenate(chunks), return_counts=True)
            yield pa.record_batch([words, counts], ["word", "n"])

    partial_counts = texts.mapInArrow(count_partition, "word long, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("count"))


def _load_base_model(
    spark: SparkSession, location: str, tokens_per_shard: int
) -> KatzModel:
    """Load the vocabulary into a model that has no n-gram levels yet."""
    words = spark.read.schema("word long, count long").parquet(f"{location}/words")
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct word counts.
    count_of_counts = words.groupBy("count").agg(F.count("*").alias("n")).toArrow()
    counts, n = (
        column.to_numpy()
        for column in count_of_counts.sort_by([("count", "descending")])
    )
    is_common = F.col("count") > int(
        counts[np.cumsum(n) > MAX_COMMON_WORDS].max(initial=0)
    )
    common = words.filter(is_common | (F.col("word") == ngrams.END)).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    word, count = (column.to_numpy() for column in common)
    is_end = word == ngrams.END
    counts_by_code = np.concatenate([[0, count[is_end].sum()], count[~is_end]])
    codebook = Codebook(word[~is_end])
    return KatzModel(
        words, int(counts @ n), int(n.sum()), counts_by_code, codebook, tokens_per_shard
    )


def _next_shard_layout(model: KatzModel) -> ShardLayout:
    """Build the next order's layout, splitting frequent histories and the start-of-text history."""
    start_key, _ = ngrams.compute_ngram_keys(
        [np.array([ngrams.START])] * (len(model.levels) + 1)
    )
    if model.levels:
        last_level = model.levels[-1]
        keys = np.append(last_level.frequent.keys, start_key)
        counts = np.append(last_level.frequent_counts, model.common_counts[ngrams.END])
    else:
        keys = start_key
        counts = np.array([model.n_tokens])
    spans = np.minimum(counts // model.frequent_count + 1, model.n_shards)
    return ShardLayout(model.n_shards, KeyIndex(keys), spans)


def _count_ngrams(texts: DataFrame, model: KatzModel, max_discounted: int) -> DataFrame:
    """Compute the COUNTS, FREQUENT and COUNT_OF_COUNTS messages for the next order."""
    order = len(model.levels) + 1
    layout = _next_shard_layout(model)
    codebook = model.codebook
    chunk_size = model.tokens_per_shard
    frequent_count = model.frequent_count

    def emit_word_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ShardMessage]:
        for batch in record_batches:
            columns = [
                codebook.encode(batch["word"].to_numpy()),
                batch["count"].to_numpy(),
            ]
            shards = layout.shard_of(*ngrams.compute_ngram_keys(columns[:-1]))
            yield from parcels.partition_by_shard(
                shards, layout.n_shards, COUNTS, columns
            )

    def emit_partial_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ShardMessage]:
        for _, tokens, offsets in ngrams.tokenize_chunks(record_batches):
            grams = ngrams.extract_ngrams(codebook.encode(tokens), offsets, order)
            histories, keys = ngrams.compute_ngram_keys(grams)
            counts = np.bincount(first_occurrence_indices(keys), minlength=len(keys))
            shards = np.where(
                counts > 0, layout.shard_of(histories, keys), parcels.NO_SHARD
            )
            yield from parcels.partition_by_shard(
                shards, layout.n_shards, COUNTS, [*grams, counts]
            )

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return parcels.to_batches(
            emit_word_counts(record_batches)
            if order == 1
            else emit_partial_counts(record_batches)
        )

    def merge_counts(
        shard: int, received: Iterator[ShardMessage]
    ) -> Iterator[ShardMessage]:
        merged = None
        for chunk in parcels.concat_in_chunks(received, 2 * chunk_size):
            merged = ngrams.sum_by_key(
                list(map(np.append, merged, chunk)) if merged else chunk
            )
        # Sort by short code, most recent history word first, so that the table compresses well.
        sort_key = np.zeros_like(merged[0])
        for column in [*merged[-3::-1], merged[-2]][:3]:
            sort_key = sort_key << 21 | column & (1 << 21) - 1
        sort_indices = np.argsort(sort_key)
        *grams, counts = (column.take(sort_indices) for column in merged)
        yield ShardMessage(shard, COUNTS, [*grams, counts])
        is_frequent = counts > frequent_count
        _, keys = ngrams.compute_ngram_keys([column[is_frequent] for column in grams])
        yield ShardMessage(shard, FREQUENT, [keys.view(np.int64), counts[is_frequent]])
        count_of_counts = np.bincount(counts[counts <= max_discounted + 1])
        yield ShardMessage(
            shard, COUNT_OF_COUNTS, [np.arange(len(count_of_counts)), count_of_counts]
        )

    messages = (model.words if order == 1 else texts).mapInArrow(
        count_partition, parcels.SCHEMA
    )
    return parcels.map_shards(messages, model.n_shards, merge_counts, light=order == 1)


def _look_up_lower_order_counts(counts: DataFrame, model: KatzModel) -> DataFrame:
    """Return LOOKUP_RESPONSE messages for the (n-1)-gram suffixes in each shard of ``counts``."""
    lower = model.levels[-1]
    n_shards = model.n_shards
    chunk_size = model.tokens_per_shard

    def emit_requests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ShardMessage]:
        for message in parcels.from_batches(record_batches):
            suffixes, _ = ngrams.distinct(message.columns[1:-1])
            shards = lower.layout.shard_of(*ngrams.compute_ngram_keys(suffixes))
            columns = [*suffixes, np.full_like(shards, message.shard)]
            yield from parcels.partition_by_shard(
                shards, n_shards, LOOKUP_REQUEST, columns
            )

    def handle_requests(
        shard: int, received: Iterator[ShardMessage]
    ) -> Iterator[ShardMessage]:
        table = Shard(lower)
        for kind, group in itertools.groupby(received, lambda message: message.kind):
            if kind != LOOKUP_REQUEST:
                table.load(*group)
                continue
            for *grams, requesters in parcels.concat_in_chunks(group, chunk_size):
                columns = [*table.find(grams)[:2], np.full_like(requesters, shard)]
                yield from parcels.partition_by_shard(
                    requesters, n_shards, LOOKUP_RESPONSE, columns
                )

    requests = counts.mapInArrow(
        lambda partition: parcels.to_batches(emit_requests(partition)), parcels.SCHEMA
    )
    is_unigram_lookup = len(model.levels) == 1
    return parcels.map_shards(
        requests, n_shards, handle_requests, model.tables[-1], light=is_unigram_lookup
    )


def _compute_backoff_weights(
    counts: DataFrame, level: Level, model: KatzModel
) -> DataFrame:
    """Compute the BACKOFFS and SPLIT_SUMS messages for the next order."""
    lower = model.levels[-1] if model.levels else None

    def compute_lower_order_probs(
        grams: ngrams.Ngrams, responses: list[np.ndarray]
    ) -> np.ndarray:
        if lower is None:
            return np.zeros(len(grams[0]))
        suffix_counts, totals, responders = responses
        suffixes, suffix_ids = ngrams.distinct(grams[1:])
        request_order = parcels.argsort_by_shard(
            lower.layout.shard_of(*ngrams.compute_ngram_keys(suffixes))
        )
        probs = np.empty(len(request_order))
        probs[request_order] = (lower.discounted(suffix_counts) / totals)[
            parcels.argsort_by_shard(responders)
        ]
        return probs[suffix_ids]

    def compute_shard_weights(
        shard: int, received: Iterator[ShardMessage]
    ) -> Iterator[ShardMessage]:
        *grams, ngram_counts = next(received).columns
        lower_order_probs = compute_lower_order_probs(
            grams, parcels.concat_messages(received)
        )
        histories, _ = ngrams.compute_ngram_keys(grams)
        history_ids, first_indices = factorize(histories)
        histories = histories.take(first_indices)
        terms = (
            ngram_counts,
            ngram_counts - level.discounted(ngram_counts),
            lower_order_probs,
        )
        sums = [ngrams.sum_by_group(history_ids, term) for term in terms]
        totals, backoffs = _normalise(*sums)
        # Inverting a weight's bits gives a negative integer, which a message stores unsplit.
        yield ShardMessage(shard, BACKOFFS, [totals, ~backoffs.view(np.int64)])
        is_split = level.layout.split.find(histories) >= 0
        partial_sums = [
            column[is_split].view(np.int64) for column in (histories, *sums)
        ]
        yield ShardMessage(shard, SPLIT_SUMS, partial_sums)

    responses = (
        counts.filter(F.lit(False))
        if lower is None
        else _look_up_lower_order_counts(counts, model)
    )
    return parcels.map_shards(
        responses, model.n_shards, compute_shard_weights, counts, light=lower is None
    )


def _stored(model: KatzModel, location: str, step: str, kind: int) -> DataFrame:
    """Read the next order's stored messages of the given kind."""
    reader = model.words.sparkSession.read.schema(parcels.SCHEMA)
    messages = reader.parquet(_next_order_path(model, location, step))
    return messages.filter(F.col("kind") == kind).select(*ShardMessage._fields)


def _next_order_path(model: KatzModel, location: str, step: str) -> str:
    return f"{location}/order-{len(model.levels) + 1}/{step}"


def _collect_sums_by_key(messages: DataFrame, *types: str) -> list[np.ndarray]:
    """Group small messages by their first column and collect the sums. Assumes few keys."""
    types, names = ("long", *types), [f"c{i}" for i in range(len(types) + 1)]

    def unpack(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in parcels.concat_in_chunks(
            parcels.from_batches(record_batches), 1 << 16
        ):
            yield pa.record_batch(
                [column.view(t) for column, t in zip(columns, types)], names
            )

    coalesced = messages.coalesce(messages.sparkSession.sparkContext.defaultParallelism)
    unpacked = coalesced.mapInArrow(unpack, ", ".join(map(" ".join, zip(names, types))))
    return [
        column.to_numpy()
        for column in unpacked.groupBy(names[0]).sum(*names[1:]).toArrow()
    ]


def _load_level(model: KatzModel, location: str, max_discounted: int) -> Level:
    counts, n_grams = _collect_sums_by_key(
        _stored(model, location, "counts", COUNT_OF_COUNTS), "long"
    )
    discounts = ngrams.good_turing_discounts(
        np.bincount(counts, n_grams, max_discounted + 2)
    )
    keys, counts = _collect_sums_by_key(
        _stored(model, location, "counts", FREQUENT), "long"
    )
    return Level(
        _next_shard_layout(model), discounts, KeyIndex(keys.view(np.uint64)), counts
    )


def _with_level(model: KatzModel, location: str, level: Level) -> KatzModel:
    partial_sums = _stored(model, location, "weights", SPLIT_SUMS)
    keys, *sums = _collect_sums_by_key(partial_sums, "long", "double", "double")
    index = KeyIndex(keys.view(np.uint64))
    totals, backoffs = ngrams.look_up(
        index, level.layout.split.keys, *_normalise(*sums)
    )
    level = dataclasses.replace(level, split_totals=totals, split_backoffs=backoffs)
    table = _stored(model, location, "counts", COUNTS).union(
        _stored(model, location, "weights", BACKOFFS)
    )
    return dataclasses.replace(
        model, levels=(*model.levels, level), tables=(*model.tables, table)
    )


def fit_katz_model(
    docs: DataFrame,
    order: int = 3,
    max_discounted: int = 5,
    tokens_per_shard: int = 1 << 20,
    location: str | None = None,
) -> KatzModel:
    """Fit and store a model from all n-grams up to ``order`` in the full ``text`` of each row.

    Tokens are the words, with A-Z lowercased, plus one end token. Null text is treated as empty,
    duplicate rows are counted each time, and other columns are ignored. Counts up to
    ``max_discounted`` are discounted. With empty input, the model gives every token probability 1.

    ``location`` is a new directory that ``load_katz_model`` can read. By default the tables go to
    the shared scratch directory and last until the process exits. ``tokens_per_shard`` bounds task
    memory and does not affect the probabilities.
    """
    if min(order, max_discounted, tokens_per_shard) < 1:
        raise ValueError("order, max_discounted and tokens_per_shard must be positive")
    spark = docs.sparkSession
    texts = docs.select("text")
    location = location or new_scratch_path(spark, "katz")
    with parcels.exchanging(spark):
        _count_words(texts).write.parquet(f"{location}/words")
        model = _load_base_model(spark, location, tokens_per_shard)
        for _ in range(order):
            counts = _count_ngrams(texts, model, max_discounted)
            parcels.write_messages(counts, _next_order_path(model, location, "counts"))
            level = _load_level(model, location, max_discounted)
            weights = _compute_backoff_weights(
                _stored(model, location, "counts", COUNTS), level, model
            )
            parcels.write_messages(
                weights, _next_order_path(model, location, "weights")
            )
            model = _with_level(model, location, level)
    settings = {
        "order": order,
        "max_discounted": max_discounted,
        "shard": tokens_per_shard,
    }
    Folder(spark, location).create_text("model.json", json.dumps(settings))
    return model


def load_katz_model(spark: SparkSession, location: str) -> KatzModel:
    """Load the model that ``fit_katz_model`` stored at ``location``."""
    settings = json.loads(Folder(spark, location).read_text("model.json"))
    model = _load_base_model(spark, location, settings["shard"])
    for _ in range(settings["order"]):
        level = _load_level(model, location, settings["max_discounted"])
        model = _with_level(model, location, level)
    return model
