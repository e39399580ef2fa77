import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from barrilake.llm import lines
from barrilake.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_query_plan, rows


def make_similar_texts() -> dict[int, str]:
    """Generate texts with near-duplicate lines of varied lengths, so many pairs are close to any similarity threshold."""
    rng = random.Random(1)
    vocabulary = generate_text(1, 900).split()
    base_lines = [
        rng.sample(vocabulary, size) for size in (1, 2, 4, 5, 9, 10, 20, 79, 90, 600)
    ]

    def make_variant() -> str:
        words = rng.choice(base_lines)
        n_edits = len(words) // 5 + 1
        kept_words = rng.sample(words, len(words) - rng.randint(0, n_edits))
        return rng.choice(" \t").join(
            kept_words
            + rng.sample(vocabulary, rng.randint(0, n_edits))
            + kept_words[:2]
        )

    return {
        doc_id: "\n".join(make_variant() for _ in range(6))
        for doc_id in rng.sample(range(999), 80)
    }


@pytest.mark.parametrize(("session", "threshold"), [("cluster", 0.8), ("spark", 0.5)])
def test_removes_exactly_the_lines_with_an_earlier_match(request, session, threshold):
    texts = make_similar_texts()
    docs = documents(request.getfixturevalue(session), texts.items())
    deduplicated = lines.deduplicate_lines(docs, threshold).collect()
    assert {
        row.doc_id: row.text for row in deduplicated
    } == brute_force.remove_repeated_lines(texts, threshold)
    for row in deduplicated:
        for line_no, *match in row.links:
            line_words, match_words = (
                set(texts[doc_id].split("\n")[i].split())
                for doc_id, i in [(row.doc_id, line_no), match]
            )
            assert (
                match < [row.doc_id, line_no]
                and len(line_words & match_words) / len(line_words | match_words)
                >= threshold
            )


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        lines,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    edge_cases = make_edge_case_documents(spark)
    duplicates = documents(
        spark, [(9, f"new\n\n{LONG_TEXT} more"), (10, generate_text(4, 120))]
    )
    deduplicated = lines.deduplicate_lines(
        edge_cases.unionByName(duplicates, allowMissingColumns=True)
    )
    assert rows(deduplicated.filter("size(links) > 0").select("doc_id", "text")) == [
        (None, ""),
        (9, "new\n"),
    ]
    assert deduplicated.count() == edge_cases.count() + 2
    assert_columns_preserved(deduplicated.filter("doc_id < 9").collect(), "links")
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans, get_query_plan(deduplicated)]
    )
    # The token rarity lookup table must be an operand of the sketch expression, not a column repeated on every row.
    assert not any(
        "table#" in line and "hashes#" in line
        for plan in plans
        for line in plan.splitlines()
    )


def test_only_duplicated_lines_are_sorted_to_find_first_occurrence(spark, monkeypatch):
    texts = [
        (doc_id, f"only in {doc_id}" + "\nin three texts" * (doc_id < 3))
        for doc_id in range(20)
    ]
    sketches = lines._build_line_sketches(documents(spark, texts), Fraction(4, 5))
    materialized_dfs = []
    monkeypatch.setattr(
        lines,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert rows(lines._copies(sketches).select("position.id_key", "match.id_key")) == [
        (1, 0),
        (2, 0),
    ]
    assert [df.count() for df in materialized_dfs] == [3, 2]


def test_prefix_tokens_are_int32_and_sorted_rarest_first(spark):
    texts = [
        (doc_id, f"everywhere half{doc_id % 2} own{doc_id}") for doc_id in range(40)
    ]
    sketches = lines._build_line_sketches(documents(spark, texts), Fraction(1, 10))
    assert dict(sketches.dtypes)["prefix"] == "array<int>"
    tokens_by_rank = zip(*(row.prefix for row in sketches.collect()))
    assert [len(set(tokens)) for tokens in tokens_by_rank] == [40, 2, 1]


def test_finds_later_match_without_reverifying_earliest_candidates(spark, monkeypatch):
    # These synthetic lines are so long that most false positives can only be ruled out by comparing their words.
    shared_text = generate_text(1, 1_500, "abcdefghijklm")
    suffixes = [generate_text(seed, 260, "nopqrstuvwxyz") for seed in range(6)]
    near_misses = [f"{shared_text} {suffix}" for suffix in suffixes]
    filler_lines = [*suffixes * 9, *(f"other{i}" for i in range(400))]
    texts = dict(
        enumerate([*near_misses, f"{near_misses[-1]} more", "\n".join(filler_lines)])
    )
    pair_counts = []

    def materialize_and_count_pairs(df):
        materialized_df = materialize(df)
        if materialized_df.columns == ["line_id", "match_id"]:
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(lines, "materialize", materialize_and_count_pairs)
    matches = lines.repeated_lines(documents(spark, texts.items()))
    assert rows(
        matches.filter("position.id_key < 7").select("position.id_key", "match.id_key")
    ) == [(6, 5)]
    assert pair_counts == [18, 11]


@pytest.fixture(scope="module")
def sketched(cluster):
    """Return documents and their line sketches: similar texts sharing a last line, plus three copies of a rare line."""
    texts = [
        (doc_id, f"{text}\nin every text")
        for doc_id, text in make_similar_texts().items()
    ]
    docs = documents(
        cluster,
        [*texts, *((doc_id, "seen three times") for doc_id in (1002, 1000, 1001))],
    )
    return docs, lines._build_line_sketches(docs, Fraction(4, 5))


def test_only_hot_lines_are_deduplicated_with_joins(sketched, monkeypatch):
    joined_rows, original_fn = [], lines._copies
    monkeypatch.setattr(
        lines, "_copies", lambda df: joined_rows.extend(df.collect()) or original_fn(df)
    )
    first_occurrences, duplicates = lines._split_exact_duplicates(sketched[1])
    assert joined_rows and all(row.has_hot for row in joined_rows)
    assert first_occurrences.count() + duplicates.count() == sketched[1].count()
    first_id, *later_ids = sorted(make_similar_texts())
    matches = duplicates.filter(
        "position.line_no = 6 OR position.id_key >= 1000"
    ).select("position.id_key", "match.id_key")
    assert sorted(map(tuple, matches.collect())) == [
        *((doc_id, first_id) for doc_id in later_ids),
        (1001, 1000),
        (1002, 1000),
    ]


def test_pruning_skips_trailing_prefix_tokens_without_losing_postings(
    sketched, monkeypatch
):
    threshold = Fraction(4, 5)
    sketches = sketched[1].filter("match IS NULL AND NOT has_hot")
    postings = lines._build_prefix_postings(sketches, lit(True))
    actual = []
    expected = (
        lines._filter_matching_postings(postings, postings, threshold)
        .withColumn("leads", lines._is_in_index_prefix(threshold))
        .collect()
    )
    assert {row.leads for row in expected} == {False, True}
    monkeypatch.setattr(
        lines, "materialize", lambda df: actual.extend(df.collect()) or df
    )
    lines._prune_postings(sketches, threshold)
    assert Counter(row[:-1] for row in actual) == Counter(row[:-1] for row in expected)


def test_bloom_filters_drop_non_candidate_lines_and_documents_before_shuffle(
    sketched, monkeypatch
):
    (docs, sketches), plans = sketched, []
    candidates = materialize(
        sketches.filter("position.id_key = 1000").select("line_id", "size")
    )
    monkeypatch.setattr(
        lines,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    assert rows(lines._fetch_line_text(docs, sketches, candidates).select("line")) == [
        ("seen three times",)
    ]
    assert ["might_contain" in plan for plan in plans] == [True, True]


def test_overlap_is_computed_with_array_except(spark, monkeypatch):
    texts = ["a b c d", " a  b c d e e ", "a\tb c d e f", "d  c b a a"]
    candidate_rows = [
        (i, i, len(set(text.split())), text) for i, text in enumerate(texts)
    ]
    candidates = spark.createDataFrame(
        candidate_rows, "line_id long, position long, size long, line string"
    )
    pairs = spark.createDataFrame(
        [(1, 0), (2, 0), (3, 1), (3, 2)], "line_id long, match_id long"
    )
    plans = []
    monkeypatch.setattr(
        lines, "materialize", lambda df: plans.append(get_query_plan(df)) or df
    )
    assert rows(
        lines._verify_candidates(pairs, candidates, Fraction(4, 5)).select(
            "position", "match"
        )
    ) == [(1, 0), (3, 1)]
    assert "array_except" in plans[0] and "array_intersect" not in plans[0]


def test_hashes_are_cached_without_compression(spark, monkeypatch):
    conf_values = []
    original_fn = lines._hashed_lines
    conf_key = "spark.sql.inMemoryColumnarStorage.compressed"
    monkeypatch.setattr(
        lines,
        "_hashed_lines",
        lambda docs: conf_values.append(spark.conf.get(conf_key)) or original_fn(docs),
    )
    assert lines.repeated_lines(documents(spark, [(1, "twice\ntwice")])).count() == 1
    assert conf_values == ["false"]


def test_session_config_is_restored(spark):
    session = spark.newSession()
    docs = documents(session, [(1, "twice\ntwice")])
    original_conf = session.conf.getAll
    assert lines.repeated_lines(docs).count() == 1
    assert session.conf.getAll == original_conf
