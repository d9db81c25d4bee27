"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-versus-one linear support vector machines (SVMs) over hashed
n-grams. The classifier for two related languages is trained on only those two, so its weights
capture what separates them. Each classifier is fitted in its own task.
"""

import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import batches
from cardledger.llm.corpus import uniform, with_struct_fields

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is a family of its own.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

# The model is sent to every task, so models with more weights than this are rejected.
MAX_WEIGHTS = 1 << 25

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
# ASCII digits, punctuation and whitespace are treated as word separators.
_BYTE_NORMALISATION_TABLE = np.uint8(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)]
)
# A text on the SVM margin (decision value 1) gets 98% confidence.
_CERTAINTY_SLOPE = 4.0

LanguageGroup = tuple[str, ...]


def _build_ngram_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Build one unit vector per text from the square roots of its hashed UTF-8 n-gram counts."""
    data, offsets = batches.to_bytes(pc.utf8_lower(texts))
    data = np.insert(_BYTE_NORMALISATION_TABLE[data], np.repeat(offsets, 2)[1:-1], 32)
    offsets = offsets + 2 * np.arange(len(offsets))
    keep_mask = (data != 32) | (np.roll(data, 1) != 32)
    keep_mask[offsets[:-1]] = True
    data = data[keep_mask]
    offsets = batches.lengths_to_offsets(batches.segment_sums(keep_mask, offsets))

    row_starts = batches.offsets_to_segment_ids(offsets) * dimensions
    n_buckets = len(texts) * dimensions
    hashes = np.zeros(len(data), np.uint32)
    bucket_arrays = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(data, -shift)) * np.uint32(0x9E3779B1)
        buckets = row_starts + (hashes >> 8) % np.uint32(dimensions)
        # N-grams that cross a text boundary go to an overflow bucket, which is discarded.
        n_crossing = np.minimum(shift, np.diff(offsets))
        buckets[batches.concat_ranges(offsets[1:] - n_crossing, n_crossing)] = n_buckets
        bucket_arrays.append(buckets)
    counts = np.bincount(np.concatenate(bucket_arrays), minlength=n_buckets)[:n_buckets]
    counts = counts.astype(np.float32).reshape(-1, dimensions)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _one_vs_one_pairs(
    families: Sequence[LanguageGroup],
) -> list[tuple[LanguageGroup, LanguageGroup]]:
    """Return all pairs of families, followed by all pairs of languages within each family."""
    class_sets = [
        families,
        *([(language,) for language in family] for family in families),
    ]
    return [
        pair for classes in class_sets for pair in itertools.combinations(classes, 2)
    ]


def _vote(margins: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class by one-versus-one vote, and the confidence of its smallest margin."""
    votes = np.zeros((len(margins), n_classes))
    min_margins = np.full(votes.shape, np.inf)
    for margin, (first, second) in zip(
        margins.T, itertools.combinations(range(n_classes), 2)
    ):
        for class_index, signed_margin in ((first, margin), (second, -margin)):
            votes[:, class_index] += signed_margin > 0
            min_margins[:, class_index] = np.minimum(
                min_margins[:, class_index], signed_margin
            )
    confidence = (1 + np.tanh(_CERTAINTY_SLOPE * min_margins / 2)) / 2
    predicted = np.argmax(votes + confidence / 2, axis=1)
    return predicted, confidence[np.arange(len(predicted)), predicted]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one row of weights per one-versus-one classifier."""

    families: tuple[LanguageGroup, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``(lang_pred, score)`` for each text."""
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.families:
            has_letter = np.asarray(
                pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
            )
            profiles = _build_ngram_profiles(texts, self.weights.shape[1])
            sizes = np.array([len(self.families), *map(len, self.families)])
            family_weights, *language_weights = np.split(
                self.weights, np.cumsum(sizes * (sizes - 1) // 2)
            )
            family, family_score = _vote(
                profiles @ family_weights.T, len(self.families)
            )
            for family_index, (members, weights) in enumerate(
                zip(self.families, language_weights)
            ):
                rows = np.flatnonzero(has_letter & (family == family_index))
                member, member_score = _vote(profiles[rows] @ weights.T, len(members))
                language[rows] = np.array(members, object)[member]
                score[rows] = family_score[rows] * member_score
        return batches.to_struct(lang_pred=pa.array(language, pa.string()), score=score)


def _fit_linear_svm(examples: pa.Table, dimensions: int, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights.

    Uses the dual coordinate descent of Hsieh et al., "A Dual Coordinate Descent Method for
    Large-scale Linear SVM" (2008). The problem is strongly convex, so it always converges.
    """
    rows = pc.sort_indices(
        examples, [("lang", "ascending"), ("place", "ascending")]
    ).to_numpy()
    labels = examples["sign"].to_pylist()
    feature_indices = [row.values.to_numpy() for row in examples["cells"]]
    values = [row.values.to_numpy() for row in examples["values"]]
    weights = np.zeros(dimensions)
    duals = np.zeros(len(labels))
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    largest_step = np.inf
    while largest_step > 0.01:
        largest_step = 0.0
        for i in rng.permutation(rows):
            indices = feature_indices[i].astype(np.intp)
            gradient = labels[i] * (weights[indices] @ values[i]) - 1 + ridge * duals[i]
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices] += step * labels[i] * values[i]
                largest_step = max(largest_step, abs(step))
    return weights.astype(np.float32)


def _sample_training_examples(
    labelled: DataFrame, language_counts: Mapping[str, int], limit: int, dimensions: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language as sparse ``(lang, place, cells, values)`` rows."""

    def build_sparse_profiles(texts: pa.Array) -> pa.Array:
        profiles = _build_ngram_profiles(texts, dimensions)
        offsets = batches.lengths_to_offsets(np.count_nonzero(profiles, axis=1))
        return batches.to_struct(
            cells=batches.to_lists(np.nonzero(profiles)[1].astype(np.int32), offsets),
            values=batches.to_lists(profiles[profiles != 0], offsets),
        )

    # Sample first so that only about 2 * limit texts per language are shuffled, whatever its size.
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, n in language_counts.items()
            for x in (lang, 2 * limit / n)
        )
    )
    sampled = labelled.filter(uniform("text") < fractions[F.col("lang")])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(uniform("text")))
    examples = (
        sampled.filter(F.col("text").rlike(_LETTER_PATTERN))
        .distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= limit)
    )
    schema = "cells array<int>, values array<float>"
    profile = batches.map_text_batches(
        build_sparse_profiles, schema, row_bytes=dimensions // 4
    )
    return with_struct_fields(examples, profile).drop("text")


def fit_language_model(
    docs: DataFrame,
    max_rows_per_side: int = 2000,
    dimensions: int = 1 << 13,
    cost: float = 10.0,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Each classifier is fitted on at most ``max_rows_per_side`` full texts per class, sampled by
    hash; a family's quota is split evenly among its languages. Duplicate texts count once. Rows
    with a null text, or with a null or ``und`` language, are ignored.
    """
    labelled = (
        docs.select("lang", "text").dropna().filter(F.col("lang") != UNDETERMINED)
    )
    max_classifiers = MAX_WEIGHTS // dimensions
    # N languages need at least N - 1 classifiers, which bounds the number of rows to collect.
    language_counts = dict(labelled.groupBy("lang").count().take(max_classifiers + 2))
    family_by_language = {
        code: tuple(codes) for codes in families.values() for code in codes
    }
    members = defaultdict(list)
    for language in sorted(language_counts):
        members[family_by_language.get(language, language)].append(language)
    observed_families = tuple(map(tuple, members.values()))
    if (
        sum(
            n * (n - 1) // 2
            for n in (len(observed_families), *map(len, observed_families))
        )
        > max_classifiers
    ):
        raise ValueError(
            "too many languages: group them into families, or use fewer dimensions"
        )

    class_pairs = _one_vs_one_pairs(observed_families)
    weights = np.zeros((len(class_pairs), dimensions), np.float32)
    if not class_pairs:
        return LanguageModel(observed_families, weights)

    def fit_classifier(examples: pa.Table) -> pa.Table:
        weight_bytes = _fit_linear_svm(examples, dimensions, cost).tobytes()
        return pa.table({"contest": examples["contest"][:1], "weights": [weight_bytes]})

    assignments = [
        {
            "contest": pair_index,
            "lang": lang,
            "sign": sign,
            "quota": max_rows_per_side // len(group),
        }
        for pair_index, pair in enumerate(class_pairs)
        for sign, group in zip((1, -1), pair)
        for lang in group
    ]
    classifiers = (
        _sample_training_examples(
            labelled, language_counts, max_rows_per_side, dimensions
        )
        .join(
            F.broadcast(
                docs.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
            ),
            "lang",
        )
        .filter(F.col("place") <= F.col("quota"))
        .groupBy("contest")
        .applyInArrow(fit_classifier, "contest long, weights binary")
    )
    for pair_index, weight_bytes in classifiers.collect():
        weights[pair_index] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(observed_families, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1] based on the full ``text``, without a shuffle.

    The score is the family confidence times the within-family language confidence. A text that is
    null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
    Ties go to the class with the largest minimum margin, then to the first in code order. All rows
    are kept, including duplicates; existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    schema = "lang_pred string, score double"
    row_bytes = model.weights.shape[1] // 4
    return with_struct_fields(
        docs, batches.map_text_batches(model.predict, schema, row_bytes=row_bytes)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the original rows scoring at least ``min_score`` in ``languages`` (default: all)."""
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    known_languages = itertools.chain.from_iterable(model.families)
    is_allowed = F.col("lang_pred").isin(
        list(known_languages if languages is None else languages)
    )
    return predictions.filter(is_allowed & (F.col("score") >= min_score)).select(
        "row.*"
    )
