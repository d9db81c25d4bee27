"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets to one representative.
2. Index each one under every (coordinate, value) of its signature and size the posting lists.
3. Two signatures that collide in ``m`` coordinates must share a list outside the ``m - 1`` longest
   of each, so only that prefix is merged. The long lists, caused by boilerplate, are skipped:
   a pair's signatures are probed instead, stopping once it cannot reach ``m``. This is DivideSkip
   from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
   (2008).
4. Verify candidate pairs with ``m`` collisions against their full shingle sets.

Steps 3 and 4 return spanning edges, so duplicate groups are never expanded into all pairs.
"""

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import batches
from cardledger.llm.corpus import releasing_shuffles
from cardledger.llm.linking import LinkPredicate, find_components_within_groups
from cardledger.operators.dedupe import deduplicate_by_key
from cardledger.operators.lineage import materialize

_COORDINATES_PER_PROBE = 64
# Sized so the shingles stay in the CPU cache while all hash functions are applied.
_SHINGLES_PER_PASS = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Links documents with at least ``percent`` Jaccard similarity on ``words``-word shingles.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold collides in too few
    of its ``coordinates``. False negatives are far less likely for more similar pairs.
    """

    percent: int = 80
    words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1 or self.min_collisions() < 1:
            raise ValueError(
                "percent must be from 1 to 100, with enough words and coordinates"
            )

    def min_collisions(self) -> int:
        """Return the highest collision threshold that satisfies ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = itertools.accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and their offsets."""
        word_hashes, offsets = batches.hash_words(texts)
        lengths = np.diff(offsets)
        # Zero-pad each text so that one shorter than the window still yields a single shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], self.words - 1), 0)
        windows = np.zeros(len(padded) - self.words + 1, np.uint64)
        for shift in range(self.words):
            windows = batches.extend_hash(windows, padded[shift : shift + len(windows)])
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        starts = offsets[:-1] + (self.words - 1) * np.arange(len(lengths))
        shingles = windows[batches.concat_ranges(starts, counts)]
        offsets = batches.lengths_to_offsets(counts)
        for start, stop in itertools.pairwise(offsets):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], batches.lengths_to_offsets(
            batches.segment_sums(is_first, offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. Empty sets get all zeros."""
        multipliers = batches.mix64(np.arange(self.coordinates)) | np.uint64(1)
        sizes = np.diff(offsets)
        nonempty = np.flatnonzero(sizes)
        signatures = np.zeros((len(sizes), self.coordinates), np.uint64)
        for rows in (
            nonempty[part]
            for part in batches.slice_by_size(sizes[nonempty], _SHINGLES_PER_PASS)
        ):
            starts = offsets[rows]
            values, starts = (
                shingles[starts[0] : offsets[rows[-1] + 1]],
                starts - starts[0],
            )
            min_hashes = [
                np.minimum.reduceat(values * factor, starts) for factor in multipliers
            ]
            signatures[rows] = np.transpose(min_hashes)
        return signatures.view(np.int64)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set digest, signature and fingerprints."""
        shingles, offsets = self.shingle_sets(texts)
        digest = [
            batches.segment_sums(part, offsets)
            for part in (shingles, batches.mix64(shingles))
        ]
        signatures = self.signatures(shingles, offsets)
        return batches.to_struct(
            n_shingles=np.diff(offsets),
            digest=batches.rows_to_lists(np.column_stack(digest).view(np.int64)),
            signature=batches.rows_to_lists(signatures),
            marks=pa.array(
                map(bytes, _fingerprint_signatures(signatures)), pa.binary()
            ),
        )


def _fingerprint_signatures(signatures: np.ndarray) -> np.ndarray:
    """Reduce each coordinate to one byte. Equal values stay equal, so no collision is missed."""
    return (signatures >> 16).astype(np.uint8)


def _has_min_collisions(
    marks: np.ndarray, needed: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs with at least ``needed`` collisions, pruning those that can no longer qualify."""
    active = np.arange(len(left))
    mismatch_budget = np.full(len(left), marks.shape[1] - needed)
    for start in range(0, marks.shape[1], _COORDINATES_PER_PROBE):
        probe = marks[:, start : start + _COORDINATES_PER_PROBE]
        mismatch_budget[active] -= np.count_nonzero(
            probe[left[active]] != probe[right[active]], axis=1
        )
        active = active[mismatch_budget[active] >= 0]
    return mismatch_budget >= 0


def _make_collision_predicate(needed: int, rows: pa.RecordBatch) -> LinkPredicate:
    fingerprints = batches.to_bytes(rows["marks"])[0].reshape(len(rows), -1)
    return functools.partial(_has_min_collisions, fingerprints, needed)


def _make_exact_similarity_predicate(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> LinkPredicate:
    shingles, offsets = similarity.shingle_sets(rows["text"])
    fingerprints = _fingerprint_signatures(similarity.signatures(shingles, offsets))
    min_collisions = similarity.min_collisions()
    sizes = np.diff(offsets)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sets = np.split(shingle_ids, offsets[1:-1])
    in_pivot = np.zeros(len(shingle_ids), bool)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_linked = _has_min_collisions(fingerprints, min_collisions, left, right) & (
            sizes[left] > 0
        )
        candidates = np.flatnonzero(is_linked)
        for pairs in np.split(candidates, batches.run_starts(left[candidates]))[1:]:
            pivot, others = left[pairs[0]], right[pairs]
            in_pivot[sets[pivot]] = True
            is_shared = in_pivot.take(
                np.concatenate([sets[other] for other in others.tolist()])
            )
            in_pivot[sets[pivot]] = False
            intersection = batches.segment_sums(
                is_shared, batches.lengths_to_offsets(sizes[others])
            )
            union = sizes[pivot] + sizes[others] - intersection
            is_linked[pairs] = 100 * intersection >= similarity.percent * union
        return is_linked

    return are_similar


def _prefix_postings(representatives: DataFrame, needed: int) -> DataFrame:
    """Return ``(group, doc_id, weight)``, skipping each document's ``needed - 1`` longest lists."""
    postings = representatives.select("doc_id", F.posexplode("signature")).select(
        "doc_id", F.xxhash64("pos", "col").alias("group")
    )
    # Singleton lists sort first in every prefix and yield no pairs. Materializing the rest feeds
    # the join directly from a shuffle, which lets Spark split skewed partitions.
    list_sizes = materialize(
        postings.groupBy("group").count().filter(F.col("count") > 1)
    )
    shortest_first = F.sort_array(F.collect_list(F.struct("count", "group")))["group"]
    lists = (
        postings.join(list_sizes, "group")
        .groupBy("doc_id")
        .agg(shortest_first.alias("lists"))
    )
    prefix = F.slice("lists", 1, F.greatest(F.size("lists") - needed + 1, F.lit(0)))
    return lists.select(
        F.explode(prefix).alias("group"), "doc_id", F.lit(1).alias("weight")
    )


def _version(text: Column) -> Column:
    """Build a sort key for rows with the same id: longest text first, with a hash tiebreaker."""
    return F.struct(
        (-F.coalesce(F.octet_length(text), F.lit(0))).alias("size"), F.xxhash64(text)
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    signatures_per_block: int = 1 << 13,
    shingles_per_block: int = 1 << 20,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` with one row per ``doc_id``.

    Documents are compared on the distinct shingles of their full ``text``, with A-Z lowercased.
    A text shorter than a shingle counts as one shingle. Null texts and texts with no words never
    match. ``component_id`` is the minimum id in the connected component; that document is ``kept``.

    Rows with a null id are dropped. For duplicate ids, the row with the longest text is used.
    Other columns are ignored. The block sizes limit memory per task and do not affect the
    result.
    """
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
        _version(F.col("text")).alias("version"),
    )
    sketch_schema = (
        "n_shingles long, digest array<long>, signature array<long>, marks binary"
    )
    sketched = texts.withColumn(
        "sketch", batches.map_text_batches(similarity.sketch, sketch_schema)
    )
    min_collisions = similarity.min_collisions()

    with releasing_shuffles(docs.sparkSession):
        sketches = sketched.select("doc_id", "version", "sketch.*")
        sketches = materialize(
            deduplicate_by_key(sketches, ["doc_id"], [F.asc("version")])
        )
        nonempty = sketches.filter(F.col("n_shingles") > 0)
        representatives = materialize(
            deduplicate_by_key(nonempty, ["digest"], [F.asc("doc_id")])
        )

        matched = find_components_within_groups(
            _prefix_postings(representatives, min_collisions),
            lambda tiled: tiled.join(
                representatives.select("doc_id", "marks"), "doc_id"
            ),
            functools.partial(_make_collision_predicate, min_collisions),
            signatures_per_block,
        )

        def join_texts(tiled: DataFrame) -> DataFrame:
            versioned = tiled.join(
                representatives.select("doc_id", "version"), "doc_id"
            )
            return versioned.join(texts, ["doc_id", "version"]).drop("version")

        candidates = matched.union(matched.select("low", "low").distinct()).toDF(
            "doc_id", "group"
        )
        weights = representatives.select("doc_id", F.col("n_shingles").alias("weight"))
        verified = find_components_within_groups(
            candidates.join(weights, "doc_id"),
            join_texts,
            functools.partial(_make_exact_similarity_predicate, similarity),
            shingles_per_block,
        )
        labeled = representatives.join(verified.toDF("doc_id", "low"), "doc_id", "left")
        components = materialize(
            labeled.select("digest", F.coalesce("low", "doc_id").alias("low"))
        )

    component_id = F.coalesce("low", "doc_id")
    return sketches.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group, plus all rows with a null id.

    For duplicate ids, only the row with the longest text can be kept.
    """
    kept_ids = group_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(kept_ids, "doc_id")
    deduplicated = deduplicate_by_key(rows, ["doc_id"], [_version(F.col("row.text"))])
    return deduplicated.select("row.*").union(docs.filter(F.isnull("doc_id")))
