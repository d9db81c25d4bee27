"""URL filtering with explicit rules, falling back to character language models for unmatched URLs.

Accepted and rejected URLs each have a variable-order Markov model. Both interpolate from the
longest known context down to the uniform distribution using Witten-Bell smoothing ("The
Zero-Frequency Problem", 1991). The per-character log-likelihood ratio is converted to a
probability by a logistic regression fitted on held-out URLs.

The most frequent contexts are held in memory by every task. The rest are spilled to a table and
joined to the symbols that need them.
"""

import dataclasses
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import batches
from cardledger.llm.corpus import uniform, with_struct_fields, working_name
from cardledger.operators.lineage import materialize, materialized

ALLOW, BLOCK = "allow", "block"

# A symbol is a UTF-8 byte value plus one, or the boundary marker. A key packs up to seven symbols.
_EDGE, _SYMBOL_BITS, _MAX_ORDER = 257, 9, 6
_CLASSES = ("accepted", "rejected")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest
    matching rule applies, with ties going to the first. If none matches, ``rule`` and ``verdict``
    are null. Existing columns with these names are overwritten.
    """
    parts = [
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    ]
    host, path = F.col("host"), F.col("path")

    def match_rule(rule: Rule) -> Column:
        matches = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(matches, F.lit([rule.host + rule.path, rule.verdict]))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, longest_first), F.lit(None).cast("array<string>")
    )
    parsed_url = F.struct(
        F.translate(parts[0], ascii_uppercase, ascii_lowercase).alias("host"),
        parts[1].alias("path"),
    )
    return with_struct_fields(pages, parsed_url).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def _compute_ngram_keys(
    urls: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each symbol's n-gram key for context lengths 0 to ``order``, and the URL offsets.

    Dropping the last symbol of a key gives the key of its context.
    """
    data, offsets = batches.to_bytes(urls)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], _EDGE)
    offsets = offsets + np.arange(len(offsets))
    positions = batches.concat_ranges(0, np.diff(offsets))
    keys = [symbols]
    for lag in range(1, order + 1):
        lagged = np.where(positions < lag, _EDGE, np.roll(symbols, lag))
        keys.append(keys[-1] | lagged << lag * _SYMBOL_BITS)
    return keys, offsets


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the ``values`` row for each query key, or zeros if missing. ``keys`` must be sorted."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[indices] * (keys[indices] == query_keys)[:, None]


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for accepted and rejected URLs.

    ``rest`` holds ``(gram, accepted, rejected)`` for any spilled contexts that are not in ``grams``.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0
    rest: DataFrame | None = None

    def in_memory(self) -> "UrlModel":
        """Return the part that tasks hold in memory, which includes every suffix of its contexts."""
        return dataclasses.replace(self, rest=None)

    def has_context(self, keys: np.ndarray) -> np.ndarray:
        """Return whether the context of each key is in ``grams``."""
        min_keys = keys >> _SYMBOL_BITS << _SYMBOL_BITS
        start, stop = np.searchsorted(
            self.grams, [min_keys, min_keys + (1 << _SYMBOL_BITS)]
        )
        return start < stop

    def probabilities(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return (accepted, rejected) probabilities per symbol, given ``_compute_ngram_keys`` keys."""
        if self.rest is not None:
            raise ValueError(
                "part of this model is in a table; apply it with judge_urls"
            )
        probability = np.full((len(keys[0]), 2), 1 / _EDGE)
        if len(self.grams):
            starts = batches.run_starts(self.grams >> _SYMBOL_BITS)
            contexts = self.grams[starts] >> _SYMBOL_BITS
            context_stats = np.add.reduceat(
                np.hstack([self.counts, self.counts > 0]), starts
            )
            for gram in keys:
                total, n_distinct = np.hsplit(
                    _look_up(contexts, context_stats, gram >> _SYMBOL_BITS), 2
                )
                n_distinct = np.maximum(n_distinct, 1)
                count = _look_up(self.grams, self.counts, gram)
                probability = (count + n_distinct * probability) / (total + n_distinct)
        return probability

    def log_likelihoods(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's mean log probability per symbol, as (accepted, rejected) columns."""
        keys, offsets = _compute_ngram_keys(urls, self.order)
        log_probs = np.log(self.probabilities(keys))
        return np.add.reduceat(log_probs, offsets[:-1]) / np.diff(offsets)[:, None]

    def log_ratios(self, urls: pa.Array) -> pa.Array:
        """Return each URL's log-likelihood ratio of rejected to accepted, in nats per symbol."""
        accepted, rejected = self.log_likelihoods(urls).T
        return pa.array(rejected - accepted)


def _find_unresolved_symbols(urls: DataFrame, in_memory_model: UrlModel) -> DataFrame:
    """Return ``(url, n_symbols, grams)``, listing the keys whose full context is not in memory."""

    def find_unresolved(texts: pa.Array) -> pa.Array:
        keys, offsets = _compute_ngram_keys(texts, in_memory_model.order)
        is_unresolved = ~in_memory_model.has_context(keys[-1])
        unresolved_offsets = batches.lengths_to_offsets(
            batches.segment_sums(is_unresolved, offsets)
        )
        return batches.to_lists(keys[-1][is_unresolved], unresolved_offsets)

    grams = batches.map_text_batches(find_unresolved, "array<long>", "url").alias(
        "grams"
    )
    n_symbols = (F.octet_length(F.make_valid_utf8("url")) + 1).alias("n_symbols")
    return urls.select("url", n_symbols, grams).filter(F.size("grams") > 0)


def _compute_symbol_adjustments(grams: DataFrame, model: UrlModel) -> DataFrame:
    """Return ``(gram, shift)``: each symbol's log-ratio adjustment from the spilled contexts."""
    in_memory_model = model.in_memory()

    def build_lookups(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            full_keys = batch["gram"].to_numpy()
            keys = [
                full_keys & (1 << (n + 1) * _SYMBOL_BITS) - 1
                for n in range(in_memory_model.order + 1)
            ]
            base_probs = in_memory_model.probabilities(keys).T
            for key in keys:
                lookups = pa.record_batch(
                    [full_keys, key, *base_probs], ["gram", "key", *_CLASSES]
                )
                yield lookups.filter(~in_memory_model.has_context(key))

    lookups = grams.mapInArrow(
        build_lookups, "gram long, key long, accepted double, rejected double"
    )
    counts = model.rest.select(
        F.col("gram").alias("key"), F.struct(*_CLASSES).alias("count")
    )
    context_stats = model.rest.groupBy(
        F.shiftright("gram", _SYMBOL_BITS).alias("context")
    ).agg(
        F.struct(*(F.sum(name).alias(name) for name in _CLASSES)).alias("total"),
        F.struct(*(F.count_if(F.col(name) > 0).alias(name) for name in _CLASSES)).alias(
            "kinds"
        ),
    )
    # Longer contexts have larger keys, so this sorts the interpolation steps shortest first.
    steps = F.sort_array(F.collect_list(F.struct("context", "count", "total", "kinds")))

    def compute_log_gain(name: str) -> Column:
        def interpolate(lower_order_prob: Column, step: Column) -> Column:
            count = F.coalesce(step["count"][name], F.lit(0))
            n_distinct = F.greatest(step["kinds"][name], F.lit(1))
            return (count + n_distinct * lower_order_prob) / (
                step["total"][name] + n_distinct
            )

        return F.log(F.aggregate("steps", F.col(name), interpolate) / F.col(name))

    return (
        lookups.withColumn("context", F.shiftright("key", _SYMBOL_BITS))
        .join(context_stats, "context")
        .join(counts, "key", "left")
        .groupBy("gram", *_CLASSES)
        .agg(steps.alias("steps"))
        .select(
            "gram",
            (compute_log_gain("rejected") - compute_log_gain("accepted")).alias(
                "shift"
            ),
        )
    )


def _compute_url_adjustments(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return ``(url, shift)``: log-ratio adjustments from the spilled contexts for distinct URLs."""
    unresolved = _find_unresolved_symbols(urls, model.in_memory())
    with materialized(
        unresolved.withColumn("id", F.monotonically_increasing_id())
    ) as indexed_urls:
        symbols = indexed_urls.select("id", F.explode("grams").alias("gram"))
        # Spark splits a skewed join key only if the other side is materialized, not an aggregation.
        with materialized(
            _compute_symbol_adjustments(symbols.select("gram").distinct(), model)
        ) as shifts:
            sums = (
                symbols.join(shifts, "gram")
                .groupBy("id")
                .agg(F.sum("shift").alias("shift"))
            )
            mean_shift = (F.col("shift") / F.col("n_symbols")).alias("shift")
            return materialize(indexed_urls.join(sums, "id").select("url", mean_shift))


def _with_log_ratio(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add the ``log_ratio`` of ``url`` under the full model, including spilled contexts."""
    ratio = batches.map_text_batches(
        model.in_memory().log_ratios, "double", "url", limit=1 << 18
    )
    if model.rest is None:
        return pages.withColumn("log_ratio", ratio)
    url = F.coalesce("url", F.lit(""))
    join_key = working_name("url")
    shift_col = working_name("shift")
    shifts = _compute_url_adjustments(
        pages.select(url.alias("url")).distinct(), model
    ).toDF(join_key, shift_col)
    return (
        pages.withColumn("log_ratio", ratio)
        .join(shifts, url == F.col(join_key), "left")
        .withColumn("log_ratio", F.col("log_ratio") + F.coalesce(shift_col, F.lit(0.0)))
        .drop(join_key, shift_col)
    )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return ``(gram, accepted, rejected, support)``, where support is the context's total count."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in (batch[part] for part in batches.text_slices(batch["url"])):
                keys, offsets = _compute_ngram_keys(chunk["url"], order)
                is_rejected = np.asarray(chunk["label"])[
                    batches.offsets_to_segment_ids(offsets)
                ]
                for gram in keys:
                    grams, inverse = np.unique(gram, return_inverse=True)
                    counts = np.bincount(
                        2 * inverse + is_rejected, minlength=2 * len(grams)
                    )
                    names = ["gram", "accepted", "rejected"]
                    yield pa.record_batch([grams, counts[::2], counts[1::2]], names)

    counts = (
        examples.mapInArrow(count_partition, "gram long, accepted long, rejected long")
        .groupBy("gram")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    )
    # Window partitions stay small because a context has at most one row per symbol.
    context_window = Window.partitionBy(F.shiftright("gram", _SYMBOL_BITS))
    return counts.withColumn(
        "support", F.sum(F.col("accepted") + F.col("rejected")).over(context_window)
    )


def _calibrate_model(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Return the model with its slope and intercept fitted by logistic regression on ``examples``."""
    with materialized(
        _with_log_ratio(examples, model).select("label", "log_ratio")
    ) as scored:
        if scored.select("label").distinct().count() < 2:
            return dataclasses.replace(model, slope=1.0)
        featurized = scored.select(
            "label", array_to_vector(F.array("log_ratio")).alias("features")
        )
        calibrator = LogisticRegression(regParam=1e-3, tol=1e-4).fit(featurized)
    return dataclasses.replace(
        model, slope=float(calibrator.coefficients[0]), intercept=calibrator.intercept
    )


def fit_url_model(
    pages: DataFrame,
    order: int = 5,
    min_support: int = 4,
    max_grams: int = 1 << 20,
    calibration_share: float = 0.2,
) -> UrlModel:
    """Fit a model on all rows with a non-null ``url`` and a ``verdict`` of allow or block.

    A hash-sampled fraction of the URLs is held out for calibration. A context of up to ``order``
    symbols is used if it occurs at least ``min_support`` times. At most ``max_grams`` n-grams are
    held in memory; the rest are spilled to the shared directory for the lifetime of the process.
    ``max_grams`` does not affect the probabilities.

    If the n-gram counts lack either class, every URL gets probability 0.5. If the calibration set
    lacks a class, the raw log ratio is used as the log odds.
    """
    if not 0 <= order <= _MAX_ORDER or min_support < 1:
        raise ValueError(
            f"order must be from 0 to {_MAX_ORDER}, and min_support positive"
        )
    examples = pages.filter(
        F.isnotnull("url") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select("url", (F.col("verdict") == BLOCK).cast("int").alias("label"))
    is_holdout = uniform("url") < calibration_share
    counts = _count_ngrams(examples.filter(~is_holdout), order).filter(
        F.col("support") >= min_support
    )
    support_bucket = F.floor(F.log2(F.col("support") / min_support))
    with materialized(counts.withColumn("doublings", support_bucket)) as counts:
        bucket_stats = (
            counts.groupBy("doublings")
            .agg(F.count("*"), *map(F.max, _CLASSES))
            .collect()
        )
        sizes = dict(row[:2] for row in bucket_stats)
        valid_cutoffs = (
            cutoff
            for cutoff in sizes
            if sum(n for bucket, n in sizes.items() if bucket >= cutoff) <= max_grams
        )
        is_in_memory = F.col("doublings") >= min(valid_cutoffs, default=math.inf)
        table, spilled = counts.filter(is_in_memory).toArrow().sort_by("gram"), None
        if len(table) < sum(sizes.values()):
            spilled = materialize(
                counts.filter(~is_in_memory).select("gram", *_CLASSES)
            )
    class_counts = np.column_stack([table[name].to_numpy() for name in _CLASSES])
    model = UrlModel(order, table["gram"].to_numpy(), class_counts, rest=spilled)
    has_both_classes = all(
        any(row[f"max({name})"] for row in bucket_stats) for name in _CLASSES
    )
    return (
        _calibrate_model(model, examples.filter(is_holdout))
        if has_both_classes
        else model
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``apply_rules`` columns, plus the model's ``log_ratio`` and ``block_probability``.

    If no rule matches, ``verdict`` is block when the probability exceeds ``threshold`` and allow
    otherwise. URLs are not truncated, and null is treated as empty. All rows are kept, including
    duplicates. No shuffle is needed if the whole model is in memory. Existing columns with the
    output names are overwritten.
    """
    probability = 1 / (1 + F.exp(-model.intercept - model.slope * F.col("log_ratio")))
    predicted_verdict = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    return _with_log_ratio(apply_rules(pages, rules), model).withColumns(
        {
            "block_probability": probability,
            "verdict": F.coalesce("verdict", predicted_verdict),
        }
    )
