import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cardledger.llm import batches, keys, parcels
from tests.llm.texts import split_words

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)

# Trigger Arrow's lazy pandas import now so it does not count against the Hypothesis deadline.
pa.array([])


@given(
    st.lists(
        st.none() | st.text("aAb\x00é \n\x0b\x1c", max_size=40), min_size=1, max_size=8
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = batches.hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [split_words(text, lower=True) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    all_words = [word for words in expected for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_chunk_order():
    words = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(set(batches.hash_words(pa.array(words))[0])) == len(words)


def test_slice_by_size_covers_input_without_splitting_items():
    assert list(batches.slice_by_size(np.array([3, 3, 50, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
    assert not list(batches.slice_by_size(np.array([], int), 5))


@given(st.lists(INTEGERS, max_size=50))
def test_shard_messages_round_trip_int64_values(values):
    sent = parcels.ShardMessage(3, 1, [np.array(values, np.int64)])
    (received,) = parcels.from_batches(parcels.to_batches([sent]))
    assert received[:2] == (3, 1) and received.columns[0].tolist() == values


def test_task_combines_chunks_into_one_row_per_shard():
    chunks = np.split(np.arange(6000), 10)
    messages = (
        message
        for chunk in chunks
        for message in parcels.partition_by_shard(chunk % 200, 200, 0, [chunk])
    )
    received = parcels.from_batches(parcels.to_batches(messages))
    assert sorted(
        (message.shard, message.columns[0].tolist()) for message in received
    ) == [(shard, list(range(shard, 6000, 200))) for shard in range(200)]


def test_factorize_and_key_index_handle_hash_collisions():
    rng = np.random.default_rng(0)
    strided_keys = [np.arange(30_000) << bits for bits in (0, 20, 48)]
    key_pool = np.concatenate([rng.integers(-(2**63), 2**63, 90_000), *strided_keys])
    for sample in (rng.choice(key_pool, size) for size in (0, 1, 200_000)):
        expected_codes = {
            key: code for code, key in enumerate(dict.fromkeys(sample.tolist()))
        }
        codes, first_indices = keys.factorize(sample)
        assert codes.tolist() == [expected_codes[key] for key in sample.tolist()]
        positions = keys.KeyIndex(sample[first_indices]).find(key_pool)
        assert positions.tolist() == [
            expected_codes.get(key, -1) for key in key_pool.tolist()
        ]
