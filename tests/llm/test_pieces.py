import functools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cardledger.llm import pieces
from cardledger.llm.double_array import DoubleArrayTrie
from cardledger.llm.queries import VOCABULARY_FILE
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return pieces.load_piece_model(VOCABULARY_FILE)


def encode(model, texts):
    return model.encode(pa.array(texts, pa.string())).to_pylist()


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=60), st.binary(max_size=9))
def test_trie_matches_exactly_its_keys(keys, noise):
    key_ids = {key: key_id for key_id, key in enumerate(keys)}
    data = noise + b"".join(keys)
    is_end = np.arange(len(data) + 1) == len(data)
    matches = DoubleArrayTrie.build(key_ids).matches(
        np.uint8(list(data)), np.arange(len(data)), is_end
    )
    actual = {
        (offset, length, key_id)
        for starts, length, ids in matches
        for offset, key_id in zip(starts, ids)
    }
    offsets = range(len(data))
    assert actual == {
        (offset, len(k), key_id)
        for k, key_id in key_ids.items()
        for offset in offsets
        if data.startswith(k, offset)
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("abéz ", min_size=1, max_size=14), min_size=1, max_size=5),
)
def test_segmentation_maximizes_score(scores, texts):
    model = pieces.PieceModel.from_pieces(
        [*BYTE_TOKENS, *scores], [0] * 256 + list(scores.values())
    )
    fallback_score = min(scores.values()) - 10

    @functools.cache
    def compute_best_score(text):
        candidates = {text[:1]: fallback_score} | {
            p: s for p, s in scores.items() if text.startswith(p)
        }
        return (
            max(s + compute_best_score(text[len(p) :]) for p, s in candidates.items())
            if text
            else 0
        )

    encoded = encode(model, texts)
    for text, ids in zip(texts, encoded):
        n_fallbacks = len(
            bytes(token_id for token_id in ids if token_id < 256).decode()
        )
        assert model.scores[
            ids
        ].sum() + n_fallbacks * fallback_score == compute_best_score(
            f" {text}".replace(" ", "▁")
        )
    assert model.decode(pa.array(encoded)).to_pylist() == texts


def test_tie_break_prefers_longer_last_piece():
    model = pieces.PieceModel.from_pieces(
        [*BYTE_TOKENS, "▁", "a", "aa"], [0] * 256 + [-1, -1, -2]
    )
    assert encode(model, ["aaa"]) == [[256, 257, 258]]


def test_encoding_matches_sentencepiece(model, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    unigram = proto.ModelProto()
    unigram.ParseFromString(
        Path(os.environ[pieces.TOKENIZER_DIR_ENV_VAR], VOCABULARY_FILE).read_bytes()
    )
    unigram.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for piece, score in zip(unigram.pieces, model.scores):
        piece.score = score
    (tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    texts = [
        generate_text(n, 50, lang) for n in range(20) for lang in SYLLABLES
    ] + EDGE_CASE_TEXTS[1:7]
    reloaded_model = pieces.load_piece_model("unigram.model", str(tmp_path))
    assert (
        encode(reloaded_model, texts) == encode(model, texts) == reference.encode(texts)
    )
    assert reference.decode(encode(model, texts)) == texts


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁<s>\n"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_round_trip_with_edge_cases_duplicates_and_conflicting_columns(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    encoded_df = pieces.encode_documents(docs, model)
    assert collect_tuples(encoded_df, "token_ids", "decoded")[:2] == [
        (None, "extra"),
        ([], "extra"),
    ]
    assert (
        collect_tuples(
            pieces.decode_documents(encoded_df.drop("text"), model), "doc_id", "text"
        )
        == rows
    )
    assert pieces.encode_documents(documents(spark, []), model, verify=True).isEmpty()


def test_decode_handles_special_ids_invalid_ids_and_invalid_utf8(spark, model):
    (word_ids,) = encode(model, ["word"])
    sequences = [
        [1, *word_ids, None, -4, 10**6, 2],
        [*word_ids, int(model.byte_ids[0xFF])],
    ]
    df = spark.createDataFrame([(ids,) for ids in sequences], "token_ids array<int>")
    assert collect_tuples(pieces.decode_documents(df, model), "text") == [
        ("word",),
        ("word\ufffd",),
    ]
