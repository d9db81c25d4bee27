"""SentencePiece encoding and decoding with the unigram model.

Each text is segmented into the pieces with the highest total log score, as in Kudo, "Subword
Regularization" (2018). Pieces are matched with a double-array trie and selected by the Viterbi
algorithm. Out-of-vocabulary characters use byte fallback, so every text round-trips exactly. For
the same reason, no normalization is applied and literal space markers are encoded as bytes.
"""

import itertools
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import batches
from cardledger.llm.corpus import working_name
from cardledger.llm.double_array import DoubleArrayTrie

# Represents a space in pieces. Prepended to each text so its first word is tokenized like the rest.
SPACE_MARKER = "▁"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BYTE_PIECE_PATTERN = re.compile("<0x([0-9A-F]{2})>")
# Score penalty for a byte-fallback character, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary holding each token id's bytes and log score, plus a trie of normal pieces."""

    surfaces: pa.Array
    scores: np.ndarray
    trie: DoubleArrayTrie
    byte_ids: np.ndarray
    fallback_score: float
    splits_at_words: bool

    @classmethod
    def from_pieces(
        cls, pieces: Sequence[str], scores: Sequence[float]
    ) -> "PieceModel":
        """Build a model from pieces ordered by id. Pass control pieces as empty strings."""
        surfaces = []
        normal_pieces = {}
        byte_ids = np.full(256, -1, np.int32)
        for piece_id, piece in enumerate(pieces):
            if byte_match := _BYTE_PIECE_PATTERN.fullmatch(piece):
                surfaces.append(bytes.fromhex(byte_match[1]))
                byte_ids[int(byte_match[1], 16)] = piece_id
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if piece:
                    normal_pieces.setdefault(surfaces[-1], piece_id)
        if byte_ids.min() < 0:
            raise ValueError("byte fallback needs the pieces <0x00> to <0xFF>")
        scores = np.array(scores, float)
        return cls(
            # Out-of-vocabulary ids map to an extra, empty surface.
            pa.array([*surfaces, b""], pa.binary()),
            scores,
            DoubleArrayTrie.build(normal_pieces),
            byte_ids,
            scores[list(normal_pieces.values())].min(initial=0) - _FALLBACK_PENALTY,
            not any(b" " in piece.lstrip(b" ") for piece in normal_pieces),
        )

    def _lattice(self, data: np.ndarray, is_end: np.ndarray) -> list[np.ndarray]:
        """Return the starts, stops, ids and scores of all matching pieces and fallback bytes."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        widths = np.zeros(len(data), np.int8)
        widths[char_starts] = np.diff(char_starts, append=len(data))
        needs_fallback, edges = widths > 0, []
        for starts, length, ids in self.trie.matches(data, char_starts, is_end):
            needs_fallback[starts[widths[starts] == length]] = False
            edges.append((starts, starts + length, ids, self.scores[ids]))
        fallback_widths = widths[needs_fallback]
        starts = batches.concat_ranges(
            np.flatnonzero(needs_fallback), fallback_widths
        ).astype(np.int32)
        byte_scores = self.fallback_score / np.repeat(fallback_widths, fallback_widths)
        edges.append((starts, starts + 1, self.byte_ids[data[starts]], byte_scores))
        return [np.concatenate(column) for column in zip(*edges)]

    def _viterbi(self, words: pa.Array) -> pa.Array:
        """Return the best segmentation of each word, breaking ties by the longer last piece."""
        data, offsets = batches.to_bytes(words)
        size = len(data) + 1
        is_end = np.zeros(size, bool)
        is_end[offsets] = True
        starts, stops, ids, scores = self._lattice(data, is_end)

        # Every path goes through the positions that no piece spans. The segments between these cut
        # points are independent, so they are processed in lockstep, one position per step.
        coverage_deltas = np.bincount(starts + 1, minlength=size) - np.bincount(
            stops, minlength=size
        )
        cut_points = np.flatnonzero(np.cumsum(coverage_deltas) == 0)
        steps = batches.concat_ranges(0, np.diff(cut_points))
        steps = steps.astype(np.min_scalar_type(steps.max(initial=0)))[starts]
        by_step = np.argsort(steps, kind="stable")
        best_scores = np.full(size, -np.inf)
        backpointers = np.zeros(size, np.intp)
        for start, stop in itertools.pairwise(
            [*batches.run_starts(steps[by_step]), len(steps)]
        ):
            edges = by_step[start:stop]
            path_scores = scores[edges] + (best_scores[starts[edges]] if start else 0)
            ends = stops[edges]
            is_better = path_scores > best_scores[ends]
            ends = ends[is_better]
            best_scores[ends], backpointers[ends] = (
                path_scores[is_better],
                edges[is_better],
            )

        is_piece_end = np.zeros(size, bool)
        positions = cut_points[1:]
        while len(positions):
            is_piece_end[positions] = True
            edges = backpointers[positions]
            positions = starts[edges[steps[edges] > 0]]
        return batches.to_lists(
            ids[backpointers[is_piece_end]], np.cumsum(is_piece_end)[offsets]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, segmenting each distinct word only once."""
        data, offsets = batches.to_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], 32)
        offsets = offsets + batches.lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_words:
            is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = batches.from_bytes(data, boundaries).dictionary_encode()
        parts = batches.text_slices(words.dictionary, 1 << 17, 1)
        segmentations = [self._viterbi(words.dictionary[part]) for part in parts]
        id_lists = pa.concat_arrays(
            [pa.array([], pa.list_(pa.int32())), *segmentations]
        ).take(words.indices)
        token_offsets = id_lists.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            token_offsets, id_lists.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.scores)
        data, offsets = batches.to_bytes(
            self.surfaces.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        offsets = offsets[
            batches.lengths_to_offsets(
                np.asarray(pc.list_value_length(id_lists).fill_null(0))
            )
        ]
        has_leading_space = (np.diff(offsets) > 0) & (
            np.append(data, np.uint8(0))[offsets[:-1]] == 32
        )
        data = np.delete(data, offsets[:-1][has_leading_space])
        texts = batches.from_bytes(
            data, offsets - batches.lengths_to_offsets(has_leading_space)
        )
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = texts.view(pa.binary()).to_pylist()
            texts = pa.array([text.decode(errors="replace") for text in raw])
        return pc.if_else(id_lists.is_null(), None, texts)


def load_piece_model(filename: str, model_dir: str | None = None) -> PieceModel:
    """Load a SentencePiece ``.model`` file from ``model_dir``, which defaults to $TOKENIZER_DIR.

    Unigram models store log probabilities, which are used as is. BPE models store integer scores
    that only rank the pieces, so the n-th piece is assigned a probability proportional to 1 / n,
    following Zipf's law.
    """
    model_dir = (
        os.environ.get(TOKENIZER_DIR_ENV_VAR, "") if model_dir is None else model_dir
    )
    vocabulary = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(model_dir, filename)
    )
    ids = list(range(len(vocabulary)))
    predicates = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_unused)
    is_special = np.any([predicate(ids) for predicate in predicates], axis=0)
    scores = np.array(vocabulary.get_score(ids))
    if np.all(scores == np.round(scores)):
        is_ranked = ~is_special & ~np.array(vocabulary.is_byte(ids))
        weights = 1 / np.arange(1, is_ranked.sum() + 1)
        scores[is_ranked] = np.log(weights / weights.sum())
    pieces = [
        "" if is_special[piece_id] else vocabulary.id_to_piece(piece_id)
        for piece_id in ids
    ]
    return PieceModel.from_pieces(pieces, scores)


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` for the full ``text``: null for null text, an empty array for empty text.

    With ``verify``, the same task also decodes the ids into ``decoded``. All rows are preserved,
    including duplicates, and no shuffle occurs. Existing columns with these names are overwritten.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return batches.to_struct(
            token_ids=ids, **({"decoded": model.decode(ids)} if verify else {})
        )

    fields = {"token_ids": "array<int>"} | ({"decoded": "string"} if verify else {})
    temp_col = working_name("pieces")
    schema = ", ".join(map(" ".join, fields.items()))
    encoded = docs.withColumn(
        temp_col, batches.map_text_batches(encode, schema, limit=_CHUNK_BYTES)
    )
    return encoded.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def decode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``text`` by decoding ``token_ids``. A null array decodes to null.

    Space markers become spaces, and the leading one is stripped. Control, unknown and null ids are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in id_batches:
            lengths = np.asarray(pc.list_value_length(id_lists).fill_null(0))
            for rows in batches.slice_by_size(lengths, batches.CHUNK_BYTES):
                yield model.decode(id_lists[rows])

    return docs.withColumn("text", F.arrow_udf(decode, "string")("token_ids"))
