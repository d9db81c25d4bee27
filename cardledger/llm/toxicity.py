"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features measure the density of abusive words, their proximity to second-person pronouns, and
the rates of capitalisation, punctuation and obfuscated spelling. Apart from a short list of English
insults, abusive words and stems are learned from the labels, so any language is supported.
"""

import itertools
import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardledger.llm import batches
from cardledger.llm.corpus import uniform
from cardledger.operators.lineage import materialized

# Common English insults.
INSULTS = """
    asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak idiot
    idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash ugly
    vermin worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton vous votre tú usted
    ustedes vosotros
""".split()

# Each lexicon has its own features, so a learned term cannot inherit a predefined insult's weight.
# Each has a count as well as a density, because long texts dilute the density.
FEATURES = (
    "insults",
    "learned_words",
    "learned_stems",
    "insult_density",
    "learned_word_density",
    "learned_stem_density",
    "word_evidence",
    "stem_evidence",
    "strongest_word",
    "strongest_stem",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Stem lengths in characters. A stem is a proper prefix of a word.
STEM_LETTERS = range(3, 8)

_TERM_KINDS = ("word", "stem")
# Leetspeak characters used in obfuscated spellings, and the letters they map to.
_DISGUISES = b"013457@$!"
_DISGUISED = b"oieastasi"
_OBFUSCATED_WORD_PATTERN = r"\pL[013457@$!*]+\pL|^[013457@$]\pL\pL"
_SEPARATORS = (
    (string.whitespace + string.punctuation).encode().translate(None, b"@$!*'")
)
_QUOTES = "'*!¡¿«»‘’“”„…"
# Minimum log-likelihood ratio, in nats. Many harmless terms reach lower values by chance.
_MIN_EVIDENCE = 7.0
# Approximate reduction in squared error from the best split on uninformative features.
_CHANCE_GAIN = 20.0
_SAMPLE_PARTITIONS = 4


def _make_translation_table(old: bytes, new: bytes) -> np.ndarray:
    return np.frombuffer(bytes.maketrans(old, new), np.uint8)


class _TokenizedTexts:
    """A tokenized batch of texts. Each distinct token is normalised only once."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = batches.to_bytes(texts)
        spaced = _make_translation_table(_SEPARATORS, b" " * len(_SEPARATORS))[data]
        token_lists = pc.ascii_split_whitespace(batches.from_bytes(spaced, offsets))
        encoded = token_lists.flatten().dictionary_encode()
        vocab = pc.utf8_ltrim(
            pc.utf8_rtrim(pc.utf8_lower(encoded.dictionary), _QUOTES + "@$"), _QUOTES
        )
        is_word = np.asarray(pc.binary_length(vocab))[encoded.indices] > 0
        self.spelling = encoded.indices.to_numpy()[is_word]
        self.offsets = batches.lengths_to_offsets(
            batches.segment_sums(is_word, token_lists.offsets.to_numpy())
        )

        data, offsets = batches.to_bytes(vocab)
        word_ids = batches.offsets_to_segment_ids(offsets)
        is_leetspeak = np.asarray(
            pc.match_substring_regex(vocab, _OBFUSCATED_WORD_PATTERN)
        )
        data = np.where(
            is_leetspeak[word_ids],
            _make_translation_table(_DISGUISES, _DISGUISED)[data],
            data,
        )
        # Collapse runs of three or more identical letters to a single letter.
        is_repeat = np.zeros(len(data), bool)
        is_repeat[1:] = (
            (data[1:] == data[:-1])
            & (word_ids[1:] == word_ids[:-1])
            & (data[1:] - 97 < 26)
        )
        keep_mask = ~(is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))
        self.plain = batches.from_bytes(
            data[keep_mask],
            batches.lengths_to_offsets(batches.segment_sums(keep_mask, offsets)),
        )
        self.is_obfuscated = np.asarray(pc.not_equal(self.plain, vocab))

    def terms(self, kind: str) -> Iterator[pa.Array]:
        """Yield the normalised vocabulary, or its stems per length (null if a word is too short)."""
        if kind == "word":
            yield self.plain
            return
        lengths = pc.utf8_length(self.plain)
        for n in STEM_LETTERS:
            stems = pc.utf8_slice_codeunits(self.plain, 0, n)
            yield pc.if_else(pc.greater(lengths, n), stems, None)

    def places_in(self, terms: Sequence[str], kind: str = "word") -> np.ndarray:
        """Return the first index in ``terms`` of each token or its stems, else ``len(terms)``."""
        value_set = pa.array(terms, pa.string())
        indices = pc.min_element_wise(
            *(pc.index_in(vocab, value_set) for vocab in self.terms(kind))
        )
        return indices.fill_null(len(terms)).to_numpy()[self.spelling]

    def all_terms(self) -> Iterator[tuple[str, pa.Array]]:
        """Yield ``(kind, terms)`` pairs for every term kind."""
        return ((kind, terms) for kind in _TERM_KINDS for terms in self.terms(kind))


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms: predefined insults, plus learned words and stems with their weights."""

    insults: Sequence[str]
    words: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)

    def has_insult(self, texts: pa.Array) -> pa.Array:
        """Return whether each text contains a predefined insult."""
        tokens = _TokenizedTexts(texts)
        is_insult = tokens.places_in(self.insults) < len(self.insults)
        return pa.array(batches.segment_sums(is_insult, tokens.offsets) > 0)

    def features(self, texts: pa.Array) -> pa.Array:
        """Compute ``FEATURES`` for each full text, using only each word's highest-weighted stem."""
        tokens = _TokenizedTexts(texts)
        text_ids = batches.offsets_to_segment_ids(tokens.offsets)
        hits = [tokens.places_in(self.insults) < len(self.insults)]
        total_weights, max_weights = np.zeros((2, len(_TERM_KINDS), len(texts)))
        for kind_idx, (kind, terms) in enumerate(
            zip(_TERM_KINDS, (self.words, self.stems))
        ):
            ranked_terms = sorted(terms, key=lambda term: (-terms[term], term))
            indices = tokens.places_in(ranked_terms, kind)
            hits.append(indices < len(terms))
            text_idx, term_idx = np.unique(
                [text_ids[hits[-1]], indices[hits[-1]]], axis=1
            )
            weights = np.sort(list(terms.values()))[::-1][term_idx]
            np.add.at(total_weights[kind_idx], text_idx, weights)
            np.maximum.at(max_weights[kind_idx], text_idx, weights)
        is_abusive = np.logical_or.reduce(hits)
        is_pronoun = tokens.places_in(SECOND_PERSON) < len(SECOND_PERSON)

        proximity = np.zeros(len(texts))
        positions = np.flatnonzero(is_abusive | is_pronoun)
        left, right = positions[:-1], positions[1:]
        is_targeted = (text_ids[left] == text_ids[right]) & (
            is_pronoun[left] != is_pronoun[right]
        )
        np.maximum.at(
            proximity, text_ids[left[is_targeted]], 1 / (right - left)[is_targeted]
        )

        def compute_rate(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            return batches.segment_sums(flags, offsets) / np.maximum(
                np.diff(offsets), 1
            )

        data, offsets = batches.to_bytes(texts)
        char_classes = [string.ascii_uppercase, "!?", string.punctuation]
        columns = [
            *(batches.segment_sums(flags, tokens.offsets) for flags in hits),
            *(compute_rate(flags, tokens.offsets) for flags in hits),
            *total_weights,
            *max_weights,
            compute_rate(is_pronoun, tokens.offsets),
            proximity,
            *(
                compute_rate(np.isin(np.arange(256), list(c.encode()))[data], offsets)
                for c in char_classes
            ),
            compute_rate(tokens.is_obfuscated[tokens.spelling], tokens.offsets),
        ]
        return batches.rows_to_lists(np.column_stack(columns))


def _extract_features(lexicon: Lexicon) -> Column:
    return array_to_vector(batches.map_text_batches(lexicon.features, "array<double>"))


def _split_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        yield from (batch[part] for part in batches.text_slices(batch["text"], 1 << 21))


def _count_document_frequencies(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each word and stem."""
    for chunk in _split_batches(rows):
        tokens = _TokenizedTexts(chunk["text"])
        labels = np.asarray(chunk["label"])
        text_ids = batches.offsets_to_segment_ids(tokens.offsets)
        for kind, vocab in tokens.all_terms():
            terms = vocab.dictionary_encode(null_encoding="encode")
            term_idx = terms.indices.to_numpy().astype(np.int64)[tokens.spelling]
            pairs = np.sort(term_idx * len(chunk) + text_ids)
            term_idx, text_idx = np.divmod(pairs[batches.run_starts(pairs)], len(chunk))
            counts = np.bincount(
                2 * term_idx + labels[text_idx], minlength=2 * len(terms.dictionary)
            )
            kinds = pa.repeat(kind, len(terms.dictionary))
            names = ["kind", "term", "clean", "toxic"]
            yield pa.record_batch(
                [kinds, terms.dictionary, counts[::2], counts[1::2]], names
            )


def _is_toxicity_indicator(
    n_clean: Column | int, n_toxic: Column | int, prior: float
) -> Column | bool:
    """Return whether a term with these counts at least halves the probability of a clean text."""
    return 2 * n_clean <= (1 - prior) * (n_clean + n_toxic)


def _drop_redundant_stems(candidates: Sequence[Row]) -> list[Row]:
    """Drop stems with the same toxic count as a longer stem, as they only add false positives."""
    redundant = {
        (row.kind, row.term[:-1], row.toxic) for row in candidates if row.kind == "stem"
    }
    return [
        row for row in candidates if (row.kind, row.term, row.toxic) not in redundant
    ]


def _find_candidate_terms(
    examples: DataFrame, prior: float, max_terms: int, min_texts: int
) -> list[Row]:
    """Return ``(kind, term, clean, toxic)`` for toxicity indicators, allowing one extra clean text.

    Near-duplicates of a toxic text would make its harmless rare words look toxic, so a term's toxic
    count is capped at its distinct left or right neighbours in toxic texts, whichever are fewer.
    """
    clean, toxic = F.col("clean"), F.col("toxic")
    candidates = _drop_redundant_stems(
        examples.mapInArrow(
            _count_document_frequencies,
            "kind string, term string, clean long, toxic long",
        )
        .dropna()
        .groupBy("kind", "term")
        .agg(F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic"))
        .filter((toxic >= min_texts) & _is_toxicity_indicator(clean - 1, toxic, prior))
        .orderBy((toxic - clean).desc(), "kind", "term")
        .take(max_terms)
    )
    terms = {
        kind: [row.term for row in candidates if row.kind == kind]
        for kind in _TERM_KINDS
    }

    def extract_neighbours(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in (
            _TokenizedTexts(chunk["text"]) for chunk in _split_batches(rows)
        ):
            text_ids = batches.offsets_to_segment_ids(tokens.offsets)
            for (kind, vocab), side in itertools.product(tokens.all_terms(), (-1, 1)):
                is_candidate = np.asarray(
                    pc.is_in(vocab, pa.array(terms[kind], pa.string()))
                )
                pos = np.flatnonzero(is_candidate[tokens.spelling])
                neighbour_pos = np.clip(
                    pos + side,
                    tokens.offsets[text_ids[pos]],
                    tokens.offsets[text_ids[pos] + 1] - 1,
                )
                columns = {
                    "kind": pa.repeat(kind, len(pos)),
                    "term": vocab.take(tokens.spelling[pos]),
                    "side": pa.repeat(side, len(pos)),
                    "neighbour": tokens.plain.take(tokens.spelling[neighbour_pos]),
                }
                yield pa.record_batch(columns)

    neighbour_counts = (
        examples.filter(F.col("label") == 1)
        .mapInArrow(
            extract_neighbours, "kind string, term string, side long, neighbour string"
        )
        .groupBy("kind", "term", "side")
        .agg(F.count_distinct("neighbour").alias("n"))
        .groupBy("kind", "term")
        .min("n")
    )
    toxic_caps = {(kind, term): n for kind, term, n in neighbour_counts.collect()}
    return [
        Row(
            kind=kind,
            term=term,
            clean=n_clean,
            toxic=min(n_toxic, toxic_caps[kind, term]),
        )
        for kind, term, n_clean, n_toxic in candidates
    ]


def _compute_term_weights(
    candidates: Sequence[Row],
    prior: float,
    min_texts: int,
    left_out_label: int | None = None,
) -> list[dict[str, float]]:
    """Return the word weights and stem weights, as log-likelihood ratios against the prior.

    If ``left_out_label`` is set, first subtract one from every count for that label (leave-one-out).
    """
    weights = {kind: {} for kind in _TERM_KINDS}
    for kind, term, n_clean, n_toxic in candidates:
        n_clean = max(n_clean - (left_out_label == 0), 0)
        n_toxic = n_toxic - (left_out_label == 1)
        p_toxic = (n_toxic + prior) / (n_clean + n_toxic + 1)
        log_ratio = n_toxic * math.log(p_toxic / prior) + n_clean * math.log(
            (1 - p_toxic) / (1 - prior)
        )
        if (
            n_toxic >= min_texts
            and _is_toxicity_indicator(n_clean, n_toxic, prior)
            and log_ratio >= _MIN_EVIDENCE
        ):
            weights[kind][term] = log_ratio
    return list(weights.values())


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated GBT classifier, or a constant prior if training saw only one class."""

    lexicon: Lexicon
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_raw_probability(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    """Replace ``features`` with ``vote``, the uncalibrated probability."""
    other_cols = [name for name in rows.columns if name != "features"]
    return trees.transform(rows).select(
        *other_cols, vector_to_array("probability")[1].alias("vote")
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``limit`` labelled ids, deduplicated by text."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    # Downsample first so the top-N sort stays small regardless of the number of labels.
    downsampled = valid_labels.filter(
        uniform("doc_id") < 2 * limit / max(valid_labels.count(), 1)
    )
    sample = (
        downsampled.select("doc_id", "toxic")
        .orderBy(uniform("doc_id"), "toxic")
        .limit(limit)
    )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    label = F.max("toxic").cast("int").alias("label")
    return texts.join(F.broadcast(sample), "doc_id").groupBy("text").agg(label)


def _toxic_fraction(group_counts: Sequence[Row]) -> float:
    return sum(row.label * row.n for row in group_counts) / max(
        sum(row.n for row in group_counts), 1
    )


def _fit_calibrated_trees(
    examples: DataFrame, group_counts: Sequence[Row], n_trees: int
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    """Fit trees and calibrate on the ``aside`` holdout. Both use all rows if a split lacks a class."""
    use_all_rows = len({(row.label, row.aside) for row in group_counts}) < 4
    n_train = sum(row.n for row in group_counts if use_all_rows or not row.aside)
    # Split thresholds come from a seeded sample, so partitioning and row order must be deterministic.
    partition_id = F.pmod("key", F.lit(_SAMPLE_PARTITIONS)).cast("int")
    examples = examples.repartitionById(
        _SAMPLE_PARTITIONS, partition_id
    ).sortWithinPartitions("key")
    trees = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        stepSize=0.3,
        minInstancesPerNode=2,
        minInfoGain=_CHANCE_GAIN / n_train,
        checkpointInterval=-1,
        seed=0,
    ).fit(examples.filter(~F.col("aside") | use_all_rows))
    scored = _with_raw_probability(
        examples.filter(F.col("aside") | use_all_rows), trees
    )
    return trees, IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
        scored
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 50_000,
    n_trees: int = 20,
    calibration_share: float = 0.2,
    insults: Sequence[str] = INSULTS,
    max_terms: int = 20_000,
    min_texts: int = 3,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``toxic`` value in ``labels`` is 1 or 0.

    At most ``max_labelled_rows`` labels are sampled by a hash of ``doc_id``. Null ids and labels
    are ignored. Identical texts are deduplicated, and count as toxic if any copy is labelled toxic.

    The lexicon is learned only from texts with no ``insults``, since an insult already explains the
    label. It holds at most ``max_terms`` terms, each seen in at least ``min_texts`` toxic texts.

    A fraction of the texts is held out from tree training for calibration. If either split lacks a
    class, all texts are used for both. If there is only one class, every score equals that label;
    if there are no labels, every score is 0.
    """
    derived_cols = {
        "has_insult": batches.map_text_batches(Lexicon(insults).has_insult, "boolean"),
        "aside": uniform("text") < calibration_share,
        "key": F.xxhash64("text"),
    }
    with materialized(
        _sample_training_examples(docs, labels, max_labelled_rows).withColumns(
            derived_cols
        )
    ) as examples:
        group_counts = examples.groupBy("label", "aside", "has_insult").agg(
            F.count("*").alias("n")
        )
        group_counts = group_counts.collect()
        prior = _toxic_fraction(group_counts)
        if prior in (0, 1):
            return ToxicityModel(Lexicon(insults), prior)
        has_insult, candidates = F.col("has_insult"), []
        no_insult_prior = _toxic_fraction(
            [row for row in group_counts if not row.has_insult]
        )
        if 0 < no_insult_prior < 1:
            candidates = _find_candidate_terms(
                examples.filter(~has_insult), no_insult_prior, max_terms, min_texts
            )

        def build_lexicon(left_out_label: int | None = None) -> Lexicon:
            return Lexicon(
                insults,
                *_compute_term_weights(
                    candidates, no_insult_prior, min_texts, left_out_label
                ),
            )

        def featurize(rows: Column, left_out_label: int | None) -> DataFrame:
            features = _extract_features(build_lexicon(left_out_label)).alias(
                "features"
            )
            return examples.filter(rows).select("label", "aside", "key", features)

        # Texts used to learn the lexicon get leave-one-out features to avoid target leakage.
        clean, toxic = (
            featurize(~has_insult & (F.col("label") == label), label)
            for label in (0, 1)
        )
        with materialized(
            clean.union(toxic).union(featurize(has_insult, None))
        ) as featurized:
            return ToxicityModel(
                build_lexicon(),
                prior,
                *_fit_calibrated_trees(featurized, group_counts, n_trees),
            )


def _score_rows(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(row, score)``, where the struct ``row`` holds all columns of ``docs``."""
    row = F.struct("*").alias("row")
    if model.trees is None:
        return docs.select(row, F.lit(float(model.prior)).alias("score"))
    scored = _with_raw_probability(
        docs.select(row, _extract_features(model.lexicon).alias("features")),
        model.trees,
    )
    return model.calibration.transform(scored).drop("vote")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the full ``text`` is toxic.

    Null text is scored as an empty string, whose features are all 0. All rows are kept, including
    duplicates, and no shuffle is needed. An existing ``score`` column is overwritten.
    """
    return _score_rows(docs.drop("score"), model).select("row.*", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return _score_rows(docs, model).filter(F.col("score") < threshold).select("row.*")
