import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barrilake.llm.differencing import partition_balanced, pack_bins
from barrilake.llm.packing import assemble_sequences, pack_documents
from barrilake.llm.queries import TRAINING_TOKENIZER
from barrilake.llm.tokens import Encoder, get_vocabulary_path, with_token_ids
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import rows
from tests.test_lost_tasks import inject_task_failure


def encode_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_partition_balanced_matches_karmarkar_karp_textbook_example():
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_adds_bins_until_items_fit_unless_max_padding_is_exceeded():
    assert len(pack_bins([8, 7, 6, 5, 4], 15, max_padding=0.5)) == 3
    assert len(pack_bins([8, 7, 6, 5, 4], 15, max_padding=0.1)) == 2


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60), st.sampled_from([0, 0.1, 1]))
def test_every_token_is_packed_into_exactly_one_bin(lengths, max_padding):
    bins = pack_bins(lengths, 32, max_padding)
    packed_tokens = [
        (item, start + offset)
        for chunks in bins
        for item, start, length in chunks
        for offset in range(length)
    ]
    assert sorted(packed_tokens) == [
        (item, offset)
        for item, length in enumerate(lengths)
        for offset in range(length)
    ]
    assert all(0 < sum(chunk[2] for chunk in chunks) <= 32 for chunks in bins)
    assert sum(lengths) >= min((1 - max_padding) * 32 * len(bins), 32 * len(bins) - 31)


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoder = Encoder(tokenizer.to_str())
    texts = [
        "",
        " \n",
        "It's  ΟΔΟΣ\tİ 12",
        "e ́é\xa0a b\x1c\x85",
        "a<|endoftext|> 's 🏠\0",
        "it's 12",
    ]
    mixed_texts = list(
        map(
            "".join,
            itertools.product(
                ["Ab", "ßÿÞ", "'s", "'S", "<", "\u0338", "İ", "7"], repeat=3
            ),
        )
    )
    for batch in (texts[:3], texts, texts[:1], mixed_texts):
        expected = [
            encode_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in batch
        ]
        assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    for n_tokens, expected_tail in (12, [8, 9, 10, 11]), (
        11,
        [8, 9, 10, 7, 7, 7, 7, 7],
    ):
        packed = pack_documents(
            create_local_dataframe(
                spark,
                [(1, encode_token_ids(range(n_tokens))), (2, None)],
                "doc_id long, ids binary",
            ),
            8,
        )
        assert rows(assemble_sequences(packed, 8, pad_id=7).select("ids")) == [
            (encode_token_ids(range(8)),),
            (encode_token_ids(expected_tail),),
        ]


def test_edge_case_rows_round_trip_regardless_of_partitioning_and_task_retries(spark):
    path = get_vocabulary_path(TRAINING_TOKENIZER)
    tokenized = materialize(with_token_ids(make_edge_case_documents(spark), path, 2))
    input_dfs = tokenized, inject_task_failure(
        tokenized.select("doc_id", "ids").coalesce(1)
    )
    packed, packed_after_retry = (
        materialize(pack_documents(df, 256, sequences_per_group=50)) for df in input_dfs
    )
    assert (
        rows(packed) == rows(packed_after_retry)
        and brute_force.compute_padding_ratio(packed.collect(), 256) < 0.03
    )

    sequences = dict(
        assemble_sequences(packed, 256).select("sequence_id", "ids").collect()
    )
    actual = []
    for chunk in packed.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[chunk.offset :][
            : chunk.length
        ].tolist()
        actual += [(chunk.doc_id or 0, *token) for token in enumerate(ids, chunk.start)]
    encodings = Tokenizer.from_file(path).encode_batch(
        [row[1] or "" for row in EDGE_CASE_ROWS], add_special_tokens=False
    )
    expected = [
        (row[0] or 0, *token)
        for row, encoding in zip(EDGE_CASE_ROWS, encodings)
        for token in enumerate([*encoding.ids, 2])
    ]
    assert sorted(actual) == sorted(expected)
