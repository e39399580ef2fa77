"""Line-level near-deduplication using an exact Jaccard similarity self-join.

Uses prefix filtering: when each line's words are sorted from rare to common, two similar lines share a word within
short prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Lines are joined on
prefix words only, and a pair is verified only if it passes the length, positional and bitmap filters. The filters
produce no false negatives. The module uses only built-in Spark functions and runs entirely in the JVM.

One earlier match is enough to remove a line, so pairs within a near-duplicate cluster are never fully enumerated: a
semi-join finds the lines that may have a match, and those are compared with the earliest lines for each word first.
Hot words (too frequent for a single task) bypass the semi-join, and the downstream joins are salted.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count,
    element_at,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from barrilake.functions.columns import ColumnOrName, all_of
from barrilake.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_rows,
    doc_id_from_key,
    key_columns,
    unwrap_rows,
)
from barrilake.llm.storage import session_settings, stored_result
from barrilake.operators.grouping import top_n_per_key
from barrilake.operators.joins import ROWS_PER_SALT, join_dimension, salted_join
from barrilake.sources.scratch import materialize

# Word frequencies are counted in 2**RARITY_BITS hash buckets, which bounds the lookup table held by each task.
# Collisions can only overestimate a frequency, and any ordering shared by all lines gives the same result.
RARITY_BITS = 20
# Number of earliest lines per word to compare against before falling back to all of them.
_EARLIEST_TRIED = 4
# Lines with at least this many distinct words get a second 64-bit bitmap.
_LONG_LINE_WORDS = 80

_DIGEST = ["digest_high", "digest_low"]
_LEVELS_PER_DOUBLING = 4
_OFFSET_BITS = 32 - RARITY_BITS
# By default, Spark's fast aggregation hash map holds only the first 65,536 keys of a task.
_ROOM_FOR_ALL_SLOTS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(RARITY_BITS)
}
# Hashes and ids have high cardinality, so dictionary encoding in Parquet and the cache would be wasted work.
_NO_DICTIONARIES = {
    "parquet.enable.dictionary": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# Let AQE use a shuffled hash join, which avoids sorting, when every partition of one side is within this size.
_SMALL_SIDES_HASHED = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def _split_line(line_col: str) -> Column:
    """Split a line on whitespace, avoiding regex if it has only spaces. Adjacent separators yield empty strings."""
    # Spark searches binary values faster than strings.
    has_only_spaces = all_of(
        ~contains(col(line_col).cast("binary"), lit(char.encode()))
        for char in "\t\v\f\r"
    )
    return split(line_col, when(has_only_spaces, " ").otherwise(r"\s"))


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line with its corpus ``position``, its digest and the ``hashes`` of its distinct words."""
    texts = docs.select(*key_columns(), "text")
    lines = texts.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.select(
        struct(*DOC_KEY_COLUMNS, "line_no").alias("position"),
        *(xxhash64(lit(name), "line").alias(name) for name in _DIGEST),
        transform(
            array_except(_split_line("line"), lit([""])), lambda word: F.hash(word)
        ).alias("hashes"),
    )


def _hash_bucket(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, _OFFSET_BITS)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_bucket_log_frequencies(lines: DataFrame) -> DataFrame:
    """Return a single row whose ``levels`` array holds the log-scaled line frequency of each hash bucket's words."""
    # Each task emits at most one partial count per bucket regardless of input size, so fewer tasks shuffle less data.
    words = lines.coalesce(lines.sparkSession.sparkContext.defaultParallelism).select(
        explode("hashes").alias("hash")
    )
    counts = words.groupBy(_hash_bucket(col("hash")).alias("slot")).count()
    levels = counts.withColumn("level", floor(_LEVELS_PER_DOUBLING * log2("count")))
    used_cells = levels.selectExpr(
        "slot div 8 AS cell", "shiftleft(level, slot % 8 * 8) AS bytes"
    )
    zero_cells = lines.sparkSession.range(2**RARITY_BITS // 8).withColumn(
        "bytes", lit(0)
    )
    cells = (
        used_cells.union(zero_cells).groupBy("cell").agg(bit_or("bytes").alias("bytes"))
    )

    def unpack_bytes(cell: Column) -> Column:
        return array(
            *(
                shiftright(cell["bytes"], shift).bitwiseAND(255)
                for shift in range(0, 64, 8)
            )
        )

    sorted_cells = sort_array(collect_list(struct("cell", "bytes")))
    return cells.agg(flatten(transform(sorted_cells, unpack_bytes)).alias("levels"))


def _map_and_sort(
    items: ColumnOrName, map_fn: Callable[[Column, Column], Column]
) -> Column:
    # Spark uses a primitive array sort only when the elements are non-nullable.
    return sort_array(
        transform(items, lambda item, index: coalesce(map_fn(item, index), lit(0)))
    )


def _build_token_order_table(lines: DataFrame) -> DataFrame:
    """Return a single row with per-bucket XOR masks (``flips``) that map hashes to tokens, and the ``first_hot`` token.

    A token is a hash whose bucket bits are replaced by the bucket's frequency rank, so tokens sort by frequency, then
    by hash. Tokens at or above ``first_hot`` may occur in more lines than an average shuffle partition holds.
    """
    lines_per_partition = lines.count() / _get_shuffle_partitions(lines)
    hot_level = math.ceil(_LEVELS_PER_DOUBLING * math.log2(lines_per_partition + 2))

    def min_hash(bucket: Column) -> Column:
        return shiftleft(bucket, _OFFSET_BITS)

    def min_token(rank: Column) -> Column:
        return shiftleft(rank.cast("long"), _OFFSET_BITS) - 2**31

    def pack(high: Column, low: Column) -> Column:
        """Pack two integers into one long, which sorts much faster than a struct."""
        return shiftleft(high, 32) + low

    def unpack_low(packed: Column) -> Column:
        return shiftright(shiftleft(packed, 32), 32).cast("int")

    by_frequency = _map_and_sort(
        "levels", lambda level, bucket: pack(level, min_hash(bucket))
    )
    by_bucket = _map_and_sort(
        by_frequency,
        lambda entry, rank: pack(
            _hash_bucket(unpack_low(entry)).cast("long"), min_token(rank)
        ),
    )
    xor_masks = transform(
        by_bucket, lambda entry, bucket: unpack_low(entry).bitwiseXOR(min_hash(bucket))
    )
    first_hot = min_token(F.size(F.filter("levels", lambda level: level < hot_level)))
    with session_settings(lines.sparkSession, _ROOM_FOR_ALL_SLOTS):
        return materialize(
            _compute_bucket_log_frequencies(lines).select(
                xor_masks.alias("flips"), first_hot.alias("first_hot")
            )
        )


def _first_occurrence_position() -> Column:
    """Return the position of a duplicate line's first occurrence. Lines with hot tokens are skipped to avoid skew."""
    digest_window = Window.partitionBy(
        *_DIGEST, when(col("has_hot"), col("position"))
    ).orderBy("position")
    return first("position").over(
        digest_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_line_sketches(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Sketch each non-blank line: its id, bitmaps, token prefix and, for exact duplicates, its ``match``."""

    def to_token(word_hash: Column) -> Column:
        """Map a word hash to its token. Collisions only add candidates."""
        return coalesce(
            col("table")[_hash_bucket(word_hash)].bitwiseXOR(word_hash), lit(0)
        )

    def build_bitmap(bit_expr: str) -> Column:
        return expr(
            f"aggregate(hashes, 0L, (bits, hash) -> bits ^ shiftleft({bit_expr}, hash))"
        )

    size = col("size")
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)
    sketch_columns = {
        # Every word toggles one bit in `bits`, and half of all words also toggle one in `half_bits`.
        "bits": build_bitmap("1L"),
        "half_bits": when(
            size >= _LONG_LINE_WORDS, build_bitmap("if(hash < 0, 1L, 0L)")
        ),
        "prefix": F.slice(
            sort_array(transform("hashes", to_token)),
            1,
            (size - min_overlap + 1).cast("int"),
        ),
    }
    # Arrays are far cheaper to cache than to write as Parquet. Lost blocks are recomputed from lineage.
    cached = (
        _hashed_lines(docs)
        .withColumn("size", F.size("hashes").cast("long"))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        lines = cached.filter(size > 0)
        token_order = _build_token_order_table(lines)
        first_hot = lit(token_order.select("first_hot").first()[0])
        sketched = lines.withColumn(
            "table", token_order.select("flips").scalar()
        ).withColumns(sketch_columns)
        flagged = sketched.drop("table", "hashes").withColumn(
            "has_hot", element_at("prefix", -1) >= first_hot
        )
        matched = flagged.withColumn("match", _first_occurrence_position())
        output_columns = {
            "line_id": monotonically_increasing_id(),
            "prefix": when(isnull("match"), col("prefix")),
        }
        return materialize(matched.withColumns(output_columns)).withColumn(
            "first_hot", first_hot
        )
    finally:
        cached.unpersist(blocking=True)


def _copies(sketches: DataFrame) -> DataFrame:
    """Return the exact duplicate lines, each with the position of its first occurrence as ``match``."""
    # min() over a struct needs a sort-based aggregate and count() does not, so filter out unique lines first.
    repeated_digests = (
        sketches.groupBy("digest_high").count().filter(col("count") > 1).drop("count")
    )
    lines = sketches.select("line_id", "position", *_DIGEST)
    # Only lines with hot tokens can have enough duplicates to skew a task.
    skewed = sketches.filter(col("has_hot"))
    lines = materialize(
        join_dimension(lines, repeated_digests, ["digest_high"], "left_semi", skewed)
    )
    first_occurrences = lines.groupBy(*_DIGEST).agg(
        F.min(struct("position", "line_id")).alias("first")
    )
    joined = join_dimension(lines, first_occurrences, _DIGEST, "inner", skewed)
    duplicates = joined.filter(col("line_id") != col("first.line_id"))
    return materialize(
        duplicates.select("line_id", "position", col("first.position").alias("match"))
    )


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sketches into first occurrences and exact duplicates. Only lines with hot tokens require joins."""
    is_first = isnull("match")
    has_hot = col("has_hot")
    hot_lines = materialize(sketches.filter(is_first & has_hot))
    hot_duplicates = _copies(hot_lines)
    distinct_lines = sketches.filter(is_first & ~has_hot).unionByName(
        materialize(hot_lines.join(hot_duplicates, "line_id", "left_anti"))
    )
    return distinct_lines, hot_duplicates.union(
        sketches.filter(~is_first).select(*hot_duplicates.columns)
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _passes_pair_filters(threshold: Fraction) -> Column:
    """Check whether postings ``a`` and ``b`` could be the first shared token of two similar lines."""
    sizes = col("a.size"), col("b.size")
    size_sum = sizes[0] + sizes[1]
    length_filter = (
        least(*sizes) * threshold.denominator >= greatest(*sizes) * threshold.numerator
    )
    position_filter = _meets_jaccard_threshold(
        least("a.n_left", "b.n_left"), size_sum, threshold
    )

    # Each differing bit implies a word that occurs in only one of the two lines.
    bits_xor, half_xor = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}")) for name in ("bits", "half_bits")
    )
    hamming_distances = bit_count(bits_xor), zeroifnull(
        bit_count(half_xor) + bit_count(half_xor.bitwiseXOR(bits_xor))
    )
    # Doubles represent these products exactly and avoid Spark's overflow checks.
    scaled_limit = (sizes[0].cast("double") + sizes[1]) * (
        threshold.denominator - threshold.numerator
    )
    bitmap_filter, half_bitmap_filter = (
        distance * float(threshold.denominator + threshold.numerator) <= scaled_limit
        for distance in hamming_distances
    )
    # The bitmap filter rejects nearly all pairs, so it goes first to short-circuit the others.
    return bitmap_filter & length_filter & position_filter & half_bitmap_filter


def _build_prefix_postings(sketches: DataFrame, condition: Column) -> DataFrame:
    """Return a posting per prefix token matching ``condition``. ``n_left`` counts the tokens from that one onward."""
    # Make the columns non-nullable so Spark skips null checks on every pair of postings.
    non_null_columns = (
        coalesce(name, lit(0)).alias(name)
        for name in ("token", "line_id", "size", "bits")
    )
    prefixes = sketches.select("*", posexplode("prefix").alias("rank", "token")).filter(
        condition
    )
    return prefixes.select(
        *non_null_columns,
        "half_bits",
        coalesce(col("size") - col("rank"), lit(0)).alias("n_left"),
    )


def _is_in_index_prefix(threshold: Fraction) -> Column:
    """Check whether a posting could match a line at least as long. Every viable pair has one such posting."""
    return _meets_jaccard_threshold(col("n_left"), 2 * col("size"), threshold)


def _by_word(postings: DataFrame) -> DataFrame:
    """Partition postings by token in a single shuffle that all consumers reuse."""
    # spark_partition_id() blocks predicate pushdown, which would otherwise give each consumer its own shuffle.
    return postings.hint("rebalance", "token").withColumn(
        "n_left", col("n_left") + 0 * spark_partition_id()
    )


def _filter_matching_postings(
    postings: DataFrame, other_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``postings`` that pass the pair filters with at least one of ``other_postings``."""
    join_condition = (
        expr("a.token = b.token")
        & _passes_pair_filters(threshold)
        & (col("a.line_id") != col("b.line_id"))
    )
    return postings.alias("a").join(
        other_postings.alias("b"), join_condition, "left_semi"
    )


def _prune_postings(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep all hot-token postings, plus the postings that pass the pair filters with another line.

    Tokens at the end of a prefix are the most frequent and generate most pairs, but need no comparison with each other.
    """
    is_hot = col("token") >= col("first_hot")
    in_index_prefix = _is_in_index_prefix(threshold)
    hot = _build_prefix_postings(sketches.filter(col("has_hot")), is_hot)
    rare = _by_word(_build_prefix_postings(sketches, ~is_hot))
    probe_matches = _by_word(
        _filter_matching_postings(
            rare, rare.filter(in_index_prefix).hint("merge"), threshold
        )
    )
    matched = _filter_matching_postings(
        rare.filter(in_index_prefix), probe_matches, threshold
    ).union(probe_matches.filter(~in_index_prefix))
    # Disable broadcast joins: the table's size is a poor estimate of the size of its exploded postings.
    with session_settings(
        sketches.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return materialize(
            matched.withColumn("is_hot", lit(False)).union(
                hot.withColumn("is_hot", lit(True))
            )
        )


def _bloom_filter_settings(n_keys: int) -> dict[str, str]:
    """Return runtime Bloom filter settings that drop most unmatched rows before a shuffle. Spark caps filter size."""
    sizes = {"expectedNumItems": n_keys + 1, "numBits": 8 * (n_keys + 1)}
    force_enable = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": 2**62,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
        for name, value in (sizes | force_enable).items()
    }


def _fetch_line_text(
    docs: DataFrame, sketches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Look up the text of each line in ``postings`` from the source documents."""
    # Spark builds a runtime Bloom filter only from a filtered scan, so add predicates that are true for every row.
    has_words = col("size") > 0
    has_lines = F.size("wanted") > 0
    with session_settings(docs.sparkSession, _bloom_filter_settings(postings.count())):
        lines = sketches.join(postings.filter(has_words), "line_id", "left_semi")
        by_document = lines.groupBy("position.id_key", "position.text_key")
        requested_lines = materialize(
            by_document.agg(
                collect_list(struct("line_id", "position", "size")).alias("wanted")
            )
        )
        texts = (
            docs.select(*key_columns(), "text")
            .join(requested_lines.filter(has_lines), DOC_KEY_COLUMNS)
            .dropDuplicates(DOC_KEY_COLUMNS)
        )
        exploded = texts.select(split("text", "\n").alias("lines"), "wanted").select(
            "lines", inline("wanted")
        )
        return materialize(
            exploded.withColumn("line", col("lines")[col("position.line_no")]).drop(
                "lines"
            )
        )


def _rank_postings(postings: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each posting's ``position``, 1-based rank within its token (``turn``) and posting list size (``n_turns``).

    Hot tokens are salted across partitions and ranked per salt, so their ranks and sizes are only lower bounds.
    """
    with_position = postings.join(lines.select("line_id", "position"), "line_id")
    salt = when(
        col("is_hot"), pmod(F.hash("line_id"), lit(_get_shuffle_partitions(postings)))
    )
    rank_window = Window.partitionBy("token", salt).orderBy("position")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        with_position.withColumns(
            {
                "turn": row_number().over(rank_window),
                "n_turns": count("*").over(full_window),
            }
        )
    )


def _join_candidate_pairs(
    postings: DataFrame, small_postings: DataFrame, threshold: Fraction, later: str
) -> DataFrame:
    """Join ``postings`` (``a``) to ``small_postings`` (``b``) on token. ``later`` names the side with the later line."""
    (earlier,) = {"a", "b"} - {later}
    posting = struct("line_id", "position", "size", "bits", "half_bits", "n_left")
    sides = (
        side.select("token", posting.alias(name))
        for name, side in (("a", postings), ("b", small_postings))
    )
    skewed = postings.filter(col("is_hot") | (col("n_turns") > ROWS_PER_SALT))
    is_candidate = _passes_pair_filters(threshold) & (
        col(earlier)["position"] < col(later)["position"]
    )
    pairs = salted_join(*sides, ["token"], "inner", skewed).filter(is_candidate)
    return materialize(
        pairs.select(f"{later}.line_id", f"{earlier}.line_id")
        .toDF("line_id", "match_id")
        .distinct()
    )


def _find_earliest_candidates(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair lines with each token's earliest lines. The first has no earlier match, and the last has no later one."""
    is_hot, rank = col("is_hot"), col("turn")
    top_ranked = postings.filter(rank <= _EARLIEST_TRIED)
    earliest_hot = top_n_per_key(
        top_ranked.filter(is_hot), ["token"], ["position"], _EARLIEST_TRIED
    )
    earliest = top_ranked.filter(~is_hot & (rank < col("n_turns"))).union(earliest_hot)
    return _join_candidate_pairs(
        postings.filter(is_hot | (rank > 1)), earliest, threshold, later="a"
    )


def _find_remaining_candidates(
    postings: DataFrame, matched: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all candidates for lines not yet ``matched``, on tokens where some earlier lines were not compared."""
    # Repartition because a row's salt derives from its partition, and each token's postings were stored together.
    long_lists = postings.filter(
        col("is_hot") | (col("n_turns") > _EARLIEST_TRIED + 1)
    ).repartition("line_id")
    tail_postings = postings.filter(col("is_hot") | (col("turn") > _EARLIEST_TRIED + 1))
    return _join_candidate_pairs(
        long_lists,
        tail_postings.join(matched, "line_id", "left_anti"),
        threshold,
        later="b",
    )


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the lines whose exact similarity to a candidate meets the threshold, with the earliest such ``match``."""
    match_lines = lines.toDF("match_id", "match", "match_size", "match_line")
    joined = salted_join(
        pairs.join(lines, "line_id"), match_lines, ["match_id"], "inner", pairs
    )
    # Candidates share most of their words, so the set difference is cheaper to build than the intersection.
    overlap = col("size") - F.size(
        array_remove(array_except(_split_line("line"), _split_line("match_line")), "")
    )
    similar = joined.filter(
        _meets_jaccard_threshold(overlap, col("size") + col("match_size"), threshold)
    )
    return materialize(
        similar.groupBy("line_id", "position").agg(F.min("match").alias("match"))
    )


@stored_result
def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the ``position`` of every line similar to an earlier line, and the position of one such ``match``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with session_settings(docs.sparkSession, _NO_DICTIONARIES | _SMALL_SIDES_HASHED):
        sketches = _build_line_sketches(docs, exact_threshold)
        distinct_lines, exact_duplicates = _split_exact_duplicates(sketches)
        pruned_postings = _prune_postings(distinct_lines, exact_threshold)
        lines = _fetch_line_text(docs, sketches, pruned_postings)
        postings = _rank_postings(pruned_postings, lines)
        early_matches = _verify_candidates(
            _find_earliest_candidates(postings, exact_threshold), lines, exact_threshold
        )
        remaining_matches = _verify_candidates(
            _find_remaining_candidates(postings, early_matches, exact_threshold),
            lines,
            exact_threshold,
        )
    return (
        exact_duplicates.union(early_matches)
        .union(remaining_matches)
        .filter(col("position") > col("match"))
        .drop("line_id")
    )


def _drop_matched_lines(text: Column, links: Column) -> Column:
    def build_mask_segment(link: Column, index: Column) -> Column:
        n_kept = link["line_no"] - coalesce(
            get(links, index - 1)["line_no"] + 1, lit(0)
        )
        return concat(array_repeat(lit(False), n_kept), lit([True]))

    removal_mask = flatten(transform(links, build_mask_segment))
    kept_lines = zip_with(
        split(text, "\n"),
        removal_mask,
        lambda line, is_removed: when(is_removed, None).otherwise(line),
    )
    return array_join(kept_lines, "\n")


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines from ``text`` whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by line number. An earlier line counts
    as a match even if it is itself removed. Blank lines are always kept. ``links`` lists the removed lines: the
    0-based ``line_no``, and the ``match_doc_id`` and ``match_line_no`` of an earlier match.

    Null and empty texts are unchanged, and long texts and lines are compared without truncation. Different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get the same result.
    Other columns pass through, except that an existing ``links`` column is overwritten.
    """
    link = struct(
        "position.line_no",
        doc_id_from_key("match.id_key").alias("match_doc_id"),
        col("match.line_no").alias("match_line_no"),
    )
    by_document = repeated_lines(docs, threshold).groupBy(
        "position.id_key", "position.text_key"
    )
    with_links = wrap_rows(docs).join(
        by_document.agg(sort_array(collect_set(link)).alias("links")),
        DOC_KEY_COLUMNS,
        "left",
    )
    deduplicated_text = _drop_matched_lines(col("row.text"), col("links"))
    text = when(isnull("links"), col("row.text")).otherwise(deduplicated_text)
    return unwrap_rows(with_links, text=text, links=coalesce("links", array()))
