"""Quality filters: repetition counts and a likelihood ratio against trusted text.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models trusted
documents and another models the raw corpus, as in Xie et al., "Data Selection for Language Models
via Importance Resampling" (2023). A document's score is the mean log ratio of its n-grams. Only
built-in expressions are used, and scoring requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.corpus import WORD_PATTERN, with_struct_fields, words, working_name

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
MAX_BROADCAST_IDS = 1 << 21

# Log ratios are stored as integer thousandths so that scores do not depend on summation order.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios, serialized as a JSON array."""

    buckets: int
    log_ratios: str


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a loop."""
    return F.transform(F.array(value), body)[0]


def _drop_last(items: Column, n: int) -> Column:
    return F.slice(items, 1, F.greatest(F.size(items) - n, F.lit(0)))


def _with_hashes(
    text: Column, body: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``body`` to the words, unigram hashes and bigram hashes of ``text``."""

    def hash_bigrams(unigrams: Column) -> Column:
        return F.transform(
            _drop_last(unigrams, 1), lambda h, i: F.xxhash64(h, unigrams[i + 1])
        )

    return _let(
        words(text),
        lambda tokens: _let(
            F.transform(tokens, lambda word: F.xxhash64(word)),
            lambda unigrams: _let(
                hash_bigrams(unigrams), lambda bigrams: body(tokens, unigrams, bigrams)
            ),
        ),
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the indices of the window hashes that occur more than once, in ascending order.

    Primitives sort much faster than structs, so each index is packed into the low bits of its hash.
    Adjacent entries in the sorted array are then compared by their full hashes.
    """

    def argsort_by_hash(mask: Column) -> Column:
        # Spark only uses the fast sort for non-nullable elements.
        packed = F.transform(
            windows, lambda h, i: F.nvl(h.bitwiseOR(mask) - mask + i, F.lit(0))
        )
        return F.transform(
            F.sort_array(packed), lambda key: key.bitwiseAND(mask).cast("int")
        )

    def find_duplicate_indices(indices: Column, hashes: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            return hashes[i].isin(F.get(hashes, i - 1), F.get(hashes, i + 1))

        return F.sort_array(F.filter(indices, is_duplicate))

    mask = F.pow(2, F.ceil(F.log2(F.size(windows) + 1))).cast("long") - 1
    return _let(
        _let(mask, argsort_by_hash),
        lambda indices: _let(
            F.transform(indices, lambda index: windows[index]),
            lambda hashes: find_duplicate_indices(indices, hashes),
        ),
    )


def _count_words_in_repeated_windows(bigrams: Column) -> Column:
    """Count the words covered by five-word windows that occur more than once in the text."""

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats,
            _let(_find_repeated_window_starts(windows), count_covered_words),
        ).otherwise(0)

    # The bigrams at offsets 0, 2 and 3 cover all five words of a window.
    windows = F.transform(
        _drop_last(bigrams, 3),
        lambda bigram, i: F.xxhash64(bigram, bigrams[i + 2], bigrams[i + 3]),
    )
    return _let(windows, count_repeated_words)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def mark_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add or replace ``trusted``: whether ``doc_id`` is in ``trusted_ids`` (false for null ids)."""
    join_key = working_name("trusted")
    ids = trusted_ids.select(F.col("doc_id").alias(join_key)).distinct()
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    joined = docs.join(ids, F.col("doc_id") == F.col(join_key), "left")
    return joined.withColumn("trusted", F.isnotnull(join_key)).drop(join_key)


def fit_quality_model(
    docs: DataFrame, buckets: int = 1 << 16, prior: float = 4.0
) -> QualityModel:
    """Fit the model in one pass, counting ``text`` n-grams for all rows and for ``trusted`` rows.

    ``prior`` is the pseudocount for each trusted bucket. The raw multinomial is smoothed in the
    same proportion, so buckets with few observations have a log ratio near 0. If there are no
    trusted words, all log ratios are 0.
    """
    if buckets < 1 or prior <= 0:
        raise ValueError("buckets and prior must be positive")
    ngrams = _with_hashes(
        F.col("text"), lambda _, unigrams, bigrams: F.concat(unigrams, bigrams)
    )
    target = F.coalesce(F.col("trusted").cast("long"), F.lit(0))
    # A plain explode adds a filter for empty arrays, which makes Spark compute the n-grams twice.
    observed_counts = (
        docs.select(target.alias("target"), ngrams.alias("grams"))
        .select("target", F.explode_outer("grams").alias("gram"))
        .groupBy(F.coalesce(F.pmod("gram", F.lit(buckets)), F.lit(-1)).alias("bucket"))
        .agg(F.sum("target").alias("target"), F.count("*").alias("raw"))
        .filter(F.col("bucket") >= 0)
    )
    zero_counts = docs.sparkSession.range(buckets, numPartitions=1).select(
        "id", F.lit(0), F.lit(0)
    )
    totals = [F.sum(name).alias(name) for name in ("target", "raw")]
    counts = observed_counts.union(zero_counts).groupBy("bucket").agg(*totals)
    sorted_buckets = F.sort_array(F.collect_list(F.struct("bucket", "target", "raw")))
    target_fraction = F.col("target") / F.greatest("raw", F.lit(1))

    def compute_log_ratio(bucket: Column) -> Column:
        ratio = (bucket["target"] + prior) / (bucket["raw"] * target_fraction + prior)
        return F.rint(F.log(ratio) * _UNITS_PER_NAT).cast("int")

    summary = counts.agg(sorted_buckets.alias("buckets"), *totals)
    return QualityModel(
        buckets,
        summary.select(F.to_json(F.transform("buckets", compute_log_ratio))).first()[0],
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_log_ratio: float = -0.15,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics and filter flags, computed over the full ``text``.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points, and matches of
    ``SYMBOL_PATTERN``. ``n_dup_lines`` counts lines that contain a word and duplicate an earlier
    line, and ``n_repeat_words`` counts words in five-word windows that occur more than once.
    ``base_failed`` flags text that is too short or too repetitive. For all other rows, ``kept`` is
    true if ``log_ratio``, in nats per n-gram, is at least ``min_log_ratio``.

    Null text is treated as empty, so all its metrics are 0. All rows are preserved, including
    duplicates. Existing columns with the same names as the outputs are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    log_ratios = F.from_json(F.lit(model.log_ratios), "array<int>")

    def add_log_ratio(acc: Column, ngram: Column) -> Column:
        return acc + log_ratios[F.pmod(ngram, F.lit(model.buckets))]

    def compute_metrics(tokens: Column, unigrams: Column, bigrams: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_words_in_repeated_windows(bigrams),
        }
        scaled_sum = F.aggregate(
            F.concat(unigrams, bigrams), F.lit(0).cast("long"), add_log_ratio
        )
        ngram_count = F.greatest(F.size(unigrams) + F.size(bigrams), F.lit(1))
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            (scaled_sum / ngram_count / _UNITS_PER_NAT).alias("log_ratio"),
        )

    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(docs, _with_hashes(text, compute_metrics)).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= min_log_ratio)}
    )
