import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barrilake.llm import bwt
from barrilake.llm.passages import split_passages, find_repeated_ranges
from barrilake.llm.repeats import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

STRING_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "é", "\0", "ab" * 6]), max_size=12
).map("".join)
property_test_settings = settings(max_examples=150, deadline=None, database=None)


def encode_symbols(strings: list[str]) -> np.ndarray:
    return (
        np.frombuffer(
            b"".join(string.encode() + b"\xff" for string in strings), np.uint8
        )
        + 1
    )


def assert_matches_brute_force(
    cleaned_rows: list, texts: list, window_size: int
) -> None:
    masks = brute_force.compute_repeat_masks(texts, window_size)
    expected = [
        (brute_force.mask_to_spans(mask), brute_force.remove_masked_bytes(text, mask))
        for text, mask in zip(texts, masks)
    ]
    assert sorted((row.spans, row.kept_bytes) for row in cleaned_rows) == sorted(
        expected
    )


@property_test_settings
@given(
    st.lists(st.lists(STRING_STRATEGY, min_size=1, max_size=3), min_size=1, max_size=4)
)
def test_merged_shards_match_bwt_of_all_strings(shards):
    strings = [
        encode_symbols([string]).tobytes() for shard in shards for string in shard
    ]
    suffixes = [
        (string[start:-1], string[start - 1])
        for string in strings
        for start in range(len(string))
    ]
    suffixes.sort(key=lambda suffix: suffix[0])
    transforms = [bwt.transform(encode_symbols(shard))[0] for shard in shards]
    interleave, lcp = bwt.merge(transforms, 200)
    assert np.concatenate(transforms)[interleave].tolist() == [
        preceding_symbol for _, preceding_symbol in suffixes
    ]
    for (first, _), (second, _), length in zip(suffixes, suffixes[1:], lcp[1:]):
        assert length == max(
            size for size in range(len(first) + 1) if first[:size] == second[:size]
        )


@property_test_settings
@given(
    st.lists(
        st.tuples(STRING_STRATEGY.filter(bool), st.integers(1, 2)),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 20),
)
def test_repeated_ranges_match_brute_force(passages, window_size):
    texts, n_copies = zip(*passages)
    repeated_ranges = zip(
        *find_repeated_ranges(
            pa.array(texts), np.array(n_copies), window_size, shard_bytes=30
        )
    )
    expected_masks = brute_force.compute_repeat_masks(
        [*texts, *(text for text, count in passages if count > 1)], window_size
    )
    actual_masks = [np.zeros_like(mask) for mask in expected_masks[: len(texts)]]
    for passage_index, start, stop in repeated_ranges:
        actual_masks[passage_index][start:stop] = True
    assert all(map(np.array_equal, actual_masks, expected_masks))


def test_each_window_is_in_one_passage_and_identical_windows_share_an_anchor():
    texts = [
        "",
        generate_text(1, 9_000),
        "ab" * 300,
        "x" * 39,
        generate_text(1, 9_000)[7:],
        "",
    ]
    passages = split_passages(pa.array(texts), 40, 10)
    anchor_by_window = {}
    window_positions = []
    for text_index, start, length, anchor in zip(
        passages["text"], passages["start"], passages["length"], passages["anchor"]
    ):
        for offset in range(start, start + length - 39):
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][offset : offset + 40], anchor
                )
                == anchor
            )
            window_positions.append((text_index, offset))
    assert window_positions == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 39)
    ]


def test_skewed_anchor_is_split_without_missing_repeats(spark):
    boilerplate = generate_text(0, 40, "abcé")
    rng = random.Random(0)
    texts = [
        generate_text(seed, 9)
        + boilerplate[rng.randrange(60) :]
        + generate_text(-seed - 99, 9, "xyz")
        for seed in range(1, 60)
    ]
    texts += [
        "1" + generate_text(1000, 20)[:47] + "2",
        "3" + generate_text(1000, 20)[:47] + "4",
        "z" * 48,
        "y" * 49,
    ]
    cleaned_df = remove_repeated_substrings(
        documents(spark, enumerate(texts)), min_bytes=48, max_anchor_bytes=300
    )
    assert_matches_brute_force(cleaned_df.collect(), texts, 48)


def test_remove_repeated_substrings_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    cleaned_rows = remove_repeated_substrings(docs).collect()
    assert_matches_brute_force(cleaned_rows, [row.text for row in docs.collect()], 400)
    assert_columns_preserved(cleaned_rows, "spans")
    assert [row.text for row in cleaned_rows if row.doc_id in (1, 8)] in (
        [None, ""],
        ["", None],
    )
