"""Entity resolution for place names missing from the lookup, trained on the listings that do match it.

An observation is one listing under one pair of name keys. Its candidate places come from fuzzy name matches in either
lookup and from other listings in the same grid cell or street. A logistic regression scores the candidates. It is
trained on the matched observations with leave-one-out features: each observation's own lookup entry and its own votes
are excluded.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from barrilake.functions.columns import all_of, all_not_null
from barrilake.functions.geo import (
    COORDINATE_COLUMNS,
    grid_index,
    has_valid_coordinates,
)
from barrilake.functions.text import name_key
from barrilake.operators.grouping import get_latest_records
from barrilake.operators.joins import join_dimension
from barrilake.operators.regression import fit_logistic
from barrilake.operators.reshape import union_all, union_with_source_label
from barrilake.plans.places.aliases import find_fuzzy_matches
from barrilake.plans.places.directory import build_gazetteer, has_place, resolve_places
from barrilake.schemas import (
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
    PLACE_NAME_COLUMNS,
    SNAPSHOT_ORDER,
)
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader
from barrilake.sources.zones import Zone

SIMILARITY_FEATURES = ["district_similarity", "neighborhood_similarity"]
LOCATION_SIGNALS = ["position", "address"]
MATCH_FEATURES = [
    *SIMILARITY_FEATURES,
    *(f"{signal}_share" for signal in LOCATION_SIGNALS),
]

CELLS_PER_DEGREE = 512
MAX_EDIT_DISTANCE = 2
# Minimum share of a grid cell's or street's matched listings that a place needs to become a candidate.
MIN_VOTE_SHARE = 0.1
MIN_CONFIDENCE = 0.8
# Approximate upper bound on the observations per task when aggregating candidates.
OBSERVATIONS_PER_TASK = 100_000

_OBSERVATION_KEYS = [*NAME_KEY_COLUMNS, "property_code", "known_place"]
_CANDIDATE_KEYS = [*NAME_KEY_COLUMNS, "place"]


def _prepare_observations(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the latest record per observation, with its ``known_place`` (if any) and grid cell and street hashes."""
    resolved = resolve_places(
        listings.filter(all_not_null(*PLACE_NAME_COLUMNS)), lookup
    )
    latest = get_latest_records(
        resolved, [*NAME_KEY_COLUMNS, "property_code"], SNAPSHOT_ORDER
    )
    cell_indices = (
        grid_index(coordinate, CELLS_PER_DEGREE) for coordinate in COORDINATE_COLUMNS
    )
    return latest.withColumn(
        "street", name_key(trim(regexp_replace("address", "[0-9,]+", " ")))
    ).select(
        *NAME_KEY_COLUMNS,
        "property_code",
        when(has_place(), struct(*PLACE_ID_COLUMNS)).alias("known_place"),
        when(has_valid_coordinates(), xxhash64(*cell_indices)).alias("position"),
        when(col("street") != "", xxhash64("street")).alias("address"),
    )


def _compute_vote_shares(observations: DataFrame) -> DataFrame:
    """Compute the leave-one-out vote ``share`` per observation, location signal and place.

    This is the smoothed fraction of other matched listings with the same signal value that belong to the place.
    """
    signal_keys = ["kind", "clue"]
    signals = observations.unpivot(
        _OBSERVATION_KEYS, LOCATION_SIGNALS, *signal_keys
    ).filter(isnotnull("clue"))
    labeled_signals = signals.filter(isnotnull("known_place"))
    votes = labeled_signals.groupBy(
        *signal_keys, col("known_place").alias("place")
    ).agg(count("*").alias("n_votes"))
    votes_with_totals = join_dimension(
        votes,
        votes.groupBy(*signal_keys).agg(F.sum("n_votes").alias("n_total")),
        signal_keys,
    )
    candidates = join_dimension(
        signals,
        votes_with_totals.filter(col("n_votes") >= MIN_VOTE_SHARE * col("n_total")),
        signal_keys,
        "inner",
    )

    n_other_votes = col("n_votes") - equal_null("place", "known_place").cast("int")
    n_other_total = col("n_total") - isnotnull("known_place").cast("int")
    # Smooth the denominator so that a single vote scores lower than many unanimous votes.
    share = n_other_votes / (n_other_total + 0.5)
    return candidates.filter(n_other_votes > 0).select(
        *_OBSERVATION_KEYS, "place", "kind", share.alias("share")
    )


def _compute_name_similarities(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the maximum Levenshtein similarity (0 to 1) between each name and its candidate place's other names."""

    def similarity(key: str) -> Column:
        entry_key = col("entry")[key]
        return 1 - levenshtein(key, entry_key) / greatest(
            length(key), length(entry_key), lit(1)
        )

    place_names = entries.select(
        "place", "lookup", struct(*NAME_KEY_COLUMNS).alias("entry")
    )
    is_own_entry = (col("lookup") == "listings") & all_of(
        col(key) == col("entry")[key] for key in NAME_KEY_COLUMNS
    )
    name_pairs = join_dimension(candidates, place_names, ["place"], "inner").filter(
        ~is_own_entry
    )
    max_similarities = (
        F.max(similarity(key)).alias(name)
        for name, key in zip(SIMILARITY_FEATURES, NAME_KEY_COLUMNS)
    )
    return name_pairs.groupBy(*_CANDIDATE_KEYS).agg(*max_similarities)


def _aggregate_candidates(raw_candidates: DataFrame, n_observations: int) -> DataFrame:
    """Aggregate to one row per observation and candidate place, with a vote share column per location signal.

    Repartitions first because a candidate's rows come from different tasks. Map-side aggregation would barely reduce
    the data, yet hold the entire join output in memory.
    """
    n_partitions = max(
        raw_candidates.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_observations / OBSERVATIONS_PER_TASK),
    )
    shares = (
        F.max(when(col("kind") == signal, col("share"))).alias(f"{signal}_share")
        for signal in LOCATION_SIGNALS
    )
    return (
        raw_candidates.repartition(n_partitions, *_OBSERVATION_KEYS)
        .groupBy(*_OBSERVATION_KEYS, "place")
        .agg(*shares)
    )


def _build_match_features(observations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per observation and candidate place, with the ``MATCH_FEATURES`` columns."""
    fuzzy_matches = find_fuzzy_matches(
        observations.select(*NAME_KEY_COLUMNS).distinct(), entries, MAX_EDIT_DISTANCE
    )
    name_matches = (
        fuzzy_matches.filter((col("edit_distance") > 0) | (col("lookup") != "listings"))
        .select(*_CANDIDATE_KEYS)
        .distinct()
    )
    name_candidates = join_dimension(
        observations.select(*_OBSERVATION_KEYS), name_matches, NAME_KEY_COLUMNS, "inner"
    )

    raw_candidates = union_all([_compute_vote_shares(observations), name_candidates])
    candidates = materialize(
        _aggregate_candidates(raw_candidates, observations.count())
    )
    similarities = _compute_name_similarities(
        candidates.select(*_CANDIDATE_KEYS).distinct(), entries
    )
    return join_dimension(candidates, similarities, _CANDIDATE_KEYS).fillna(0.0)


def match_places(
    listings: DataFrame,
    lookup_listings: DataFrame,
    lookup_income: DataFrame,
    model_zone: Zone,
) -> DataFrame:
    """Train and save the matcher, and predict a place for each pair of name keys missing from the listings lookup.

    ``confidence`` is the predicted probability of that place, averaged over all listings with the name. The output
    also includes the mean feature values. Names with no candidate get a null place, and ``needs_review`` flags
    low-confidence matches.
    """
    entries = union_with_source_label(
        {
            "listings": build_gazetteer(lookup_listings),
            "income": build_gazetteer(lookup_income),
        },
        "lookup",
    )
    observations = materialize(_prepare_observations(listings, lookup_listings))
    features_df = _build_match_features(
        observations,
        materialize(
            entries.withColumn("place", struct(*PLACE_ID_COLUMNS)).drop(
                *PLACE_ID_COLUMNS
            )
        ),
    )

    is_unresolved = isnull("known_place")
    model = fit_logistic(
        features_df.filter(~is_unresolved),
        MATCH_FEATURES,
        col("place") == col("known_place"),
    )
    model.save(model_zone, "place_matcher_terms")

    # Round so that floating-point summation order does not break ties between equally likely places.
    support = F.round(F.sum(model.probability()), 6).alias("support")
    feature_means = (avg(name).alias(name) for name in MATCH_FEATURES)
    scored_candidates = (
        features_df.filter(is_unresolved)
        .groupBy(*_CANDIDATE_KEYS)
        .agg(support, *feature_means)
    )
    best_matches = get_latest_records(
        scored_candidates,
        NAME_KEY_COLUMNS,
        ["support", "neighborhood_similarity", "place"],
    )

    unresolved_names = (
        observations.filter(is_unresolved)
        .groupBy(*NAME_KEY_COLUMNS)
        .agg(count("*").alias("n_adverts"))
    )
    confidence = zeroifnull("support") / col("n_adverts")
    return unresolved_names.join(best_matches, NAME_KEY_COLUMNS, "left").select(
        *NAME_KEY_COLUMNS,
        "n_adverts",
        "place.*",
        confidence.alias("confidence"),
        (confidence < MIN_CONFIDENCE).alias("needs_review"),
        *MATCH_FEATURES,
    )


def learned_place_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unresolved place names to IDs by spelling, coordinates and address, with a confidence score for review."""
    tables = TableReader(spark, data_dir)
    model_zone = Zone.named(spark, "models")
    return match_places(
        tables["listings"],
        tables["lookup_listings"],
        tables["lookup_income"],
        model_zone,
    )
