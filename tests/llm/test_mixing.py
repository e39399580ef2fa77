from collections import Counter

import pytest

from barrilake.llm.mixing import (
    apply_mix,
    plan_mix,
    schedule_blocks,
    count_sampled_words,
)
from barrilake.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows


def test_every_schedule_prefix_preserves_source_proportions(spark):
    n_blocks = [1_500, 1, 0, 900, 299]
    slots = (
        schedule_blocks(
            create_local_dataframe(
                spark, enumerate(n_blocks), "source_no long, n_blocks long"
            )
        )
        .orderBy("slot")
        .collect()
    )
    scheduled_counts = Counter()
    for n_slots, slot in enumerate(slots, 1):
        assert slot.block == scheduled_counts[slot.source_no]
        scheduled_counts[slot.source_no] += 1
        assert all(
            abs(scheduled_counts[source] - n_slots * count / sum(n_blocks)) < 4
            for source, count in enumerate(n_blocks)
        )
    assert [scheduled_counts[source] for source in range(5)] == n_blocks


def test_blocks_are_equal_sized_and_independent_of_partitioning(spark):
    docs = documents(
        spark, ((n, generate_text(n, 5 + n), None, "aabc"[n % 4]) for n in range(40))
    )
    columns = ["slot", "offset", "length", "doc_id", "epoch", "start"]
    chunks, repartitioned_chunks = (
        rows(
            plan_mix(df, {"a": 1, "b": 3}, 1.0, 2, block_words=16).pieces.select(
                *columns
            )
        )
        for df in (docs, docs.repartition(5))
    )
    assert chunks == repartitioned_chunks
    words_by_slot = Counter()
    words_by_source = Counter()
    for slot, offset, length, doc_id, *_ in chunks:
        assert offset == words_by_slot[slot]
        words_by_slot[slot] += length
        words_by_source["aabc"[doc_id % 4]] += length
    assert (
        words_by_source == {"a": 480, "b": 500}
        and sum(size != 16 for size in words_by_slot.values()) == 1
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    input_word_counts = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        input_word_counts[source] += len(brute_force.split_words(text))
    mix = plan_mix(docs, (5, 2, 1), 1.5, 2)
    sampled_word_counts = Counter()
    mixed = apply_mix(docs, mix).collect()
    report = count_sampled_words(mix).collect()
    for row in mixed:
        sampled_word_counts[row.source] += len(brute_force.split_words(row.text))
    assert sampled_word_counts == pytest.approx(
        brute_force.compute_source_targets(input_word_counts), abs=0.5
    )
    assert (
        len(report) == len(EDGE_CASE_ROWS)
        and sum(row.taken for row in report) == sampled_word_counts.total()
    )
    assert_columns_preserved(mixed)
