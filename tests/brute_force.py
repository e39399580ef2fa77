"""Checks for queries that have no SQL equivalent, using brute force, error bounds or held-out accuracy.

Each check takes the query result and the data directory the query ran on.
"""

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pytest

from barrilake.plans.indicators.specs import (
    LISTINGS_AS_OF_INDICATORS,
    PLACE_INDICATORS,
    UNEMPLOYMENT_MONTHLY,
)
from barrilake.plans.market.specs import (
    IS_PRICED,
    LOCATE_UNRESOLVED_LISTINGS,
    SNAPSHOT_MONTH,
    MONTHLY_PRICE_STATS,
)
from barrilake.plans.models.specs import PRICE_MODEL_INPUTS
from barrilake.plans.places.specs import SUGGEST_PLACE_MATCHES
from barrilake.plans.quality.specs import PROFILE_SOURCES
from barrilake.plans.upkeep.specs import RESOLVED_OBSERVATIONS
from barrilake.plans.zones import specs as zones
from barrilake.plans.zones.specs import ARCHIVED_LISTINGS, is_positive_sql
from barrilake.schemas import ARCHIVED_LISTING_SCHEMA, INCOME_HEADER, LOOKUP_TABLE_NAMES
from tests.support import plain_key, plain_stripped, run_sql

PLACE = ["district_id", "neighborhood_id"]
FEATURES = [
    "log_size",
    "rooms",
    "bathrooms",
    "has_lift",
    "exterior",
    "needs_work",
    "is_new",
]
FEATURES += ["log_income", "unemployed_per_100"]


def _query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def _join_one_to_one(
    result: pd.DataFrame, expected: pd.DataFrame, keys: list[str]
) -> pd.DataFrame:
    """Join the actual and expected rows, asserting that both sides have the same unique join keys."""
    joined = result.merge(
        expected, on=keys, suffixes=("", "_true"), validate="one_to_one"
    )
    assert len(joined) == len(result) == len(expected)
    return joined


def check_normalize_addresses(result, data_dir):
    counts = run_sql(
        "SELECT address, count(DISTINCT property_code) FROM listings GROUP BY ALL",
        data_dir,
    )
    expected = [
        (a, plain_stripped(a), plain_key(a), n)
        for a, n in zip(*counts.to_pydict().values())
        if a is not None
    ]
    assert sorted(result.itertuples(index=False, name=None)) == sorted(expected)


def check_approx_profile_sources(result, data_dir):
    expected = _query_to_pandas(
        f"FROM ({PROFILE_SOURCES}) WHERE table_name NOT LIKE 'lookup%'", data_dir
    )
    joined = _join_one_to_one(result, expected, ["table_name", "column_name"])
    assert (joined.n_rows == joined.n_rows_true).all() and (
        joined.n_null == joined.n_null_true
    ).all()
    assert (
        abs(joined.approx_distinct - joined.n_distinct)
        <= np.maximum(0.05 * joined.n_distinct, 2)
    ).all()
    assert (joined.approx_distinct[joined.n_distinct == 0] == 0).all()


def check_approx_price_quantiles(result, data_dir):
    groups = _query_to_pandas(
        f"""SELECT operation, district_n, list_sort(list(price / size)) AS prices,
                   unnest([5, 25, 50, 75, 95]) AS percent_point
            FROM ({ARCHIVED_LISTINGS}) WHERE district IS NOT NULL AND operation IS NOT NULL AND {IS_PRICED}
            GROUP BY operation, ROLLUP (district_n)""",
        data_dir,
    )
    for row in _join_one_to_one(
        result, groups, ["operation", "district_n", "percent_point"]
    ).itertuples():
        ranks = np.flatnonzero(row.prices == row.price_m2) + 1
        assert row.n_rows == len(row.prices)
        assert (
            min(abs(ranks - row.n_rows * row.percent_point / 100))
            <= 0.005 * row.n_rows + 1
        )
    by_group = result.sort_values("percent_point").groupby(
        ["operation", "district_n"], dropna=False
    )
    assert all(group.price_m2.is_monotonic_increasing for _, group in by_group)


def check_approx_distinct_properties(result, data_dir):
    expected = _query_to_pandas(
        f"""SELECT district_n, {SNAPSHOT_MONTH} AS month_start, count(*) AS n_rows, count(DISTINCT property_code) AS n_codes
            FROM ({ARCHIVED_LISTINGS}) WHERE district IS NOT NULL AND property_code IS NOT NULL
            GROUP BY CUBE (district_n, month_start) HAVING count(*) > 0""",
        data_dir,
    )
    joined = _join_one_to_one(result, expected, ["district_n", "month_start"])
    assert (joined.n_rows == joined.n_rows_true).all()
    assert (
        abs(joined.approx_properties - joined.n_codes)
        <= np.maximum(0.05 * joined.n_codes, 2)
    ).all()


def _fit_ridge(train_df: pd.DataFrame, penalty: float) -> np.ndarray:
    """Fit ridge regression as ordinary least squares, augmented with one penalty row per weight."""
    design = np.column_stack([np.ones(len(train_df)), train_df[FEATURES]])
    penalty_rows = np.sqrt(penalty * len(train_df)) * np.eye(len(FEATURES) + 1)[1:]
    return np.linalg.lstsq(
        np.vstack([design, penalty_rows]),
        np.append(np.log(train_df.price), np.zeros(len(FEATURES))),
    )[0]


def check_hedonic_price_model(result, data_dir):
    train_df = _query_to_pandas(
        f"FROM ({PRICE_MODEL_INPUTS}) WHERE NOT is_test", data_dir
    )
    expected = (
        dict(zip(["intercept", *FEATURES], np.exp(_fit_ridge(train_df, 0.0001))))
        if len(train_df)
        else {}
    )
    assert dict(zip(result.term, result.price_factor)) == pytest.approx(
        expected, rel=1e-8
    )
    assert (result.n_train == len(train_df)).all()


def check_select_price_model(result, data_dir):
    train_df = _query_to_pandas(
        f"SELECT *, month(last_seen) % 3 AS fold FROM ({PRICE_MODEL_INPUTS}) WHERE NOT is_test",
        data_dir,
    )
    if train_df.fold.nunique() < 2:
        assert result.empty
        return
    assert list(result.penalty) == [0.0001, 0.001, 0.01, 0.1, 1]
    for row in result.itertuples():
        errors = []
        for fold, held_out in train_df.groupby("fold"):
            intercept, *weights = _fit_ridge(
                train_df[train_df.fold != fold], row.penalty
            )
            errors += list(
                np.log(held_out.price) - intercept - held_out[FEATURES] @ weights
            )
        assert (row.n_rows, row.cv_rmse) == (
            len(errors),
            pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-8),
        )
    assert list(result.cv_rmse[result.is_best]) == [result.cv_rmse.min()]


def check_place_month_price_effects(result, data_dir):
    monthly_stats = _query_to_pandas(
        f"FROM ({MONTHLY_PRICE_STATS}) WHERE operation = 'sale'", data_dir
    )
    if monthly_stats.empty:
        assert result.empty
        return
    labels = (
        monthly_stats.district_id + "/" + monthly_stats.neighborhood_id,
        monthly_stats.month_start.astype(str),
    )
    design = pd.concat([pd.get_dummies(label, dtype=float) for label in labels], axis=1)
    centered_log_prices = (
        np.log(monthly_stats.median_m2) - np.log(monthly_stats.median_m2).mean()
    )
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ centered_log_prices
    )
    names = (result.district_id + "/" + result.neighborhood_id).fillna(
        result.month_start.astype(str)
    )
    assert dict(zip(names, result.price_factor)) == pytest.approx(
        dict(zip(design, np.exp(effects))), rel=1e-9
    )
    assert dict(zip(names, result.n_cells)) == dict(design.sum())


def check_predict_sale_price(result, data_dir):
    inputs = _query_to_pandas(PRICE_MODEL_INPUTS, data_dir)
    train_df = inputs[~inputs.is_test]
    joined = _join_one_to_one(
        result, inputs[inputs.is_test], ["property_code", "price"]
    )
    assert (np.isfinite(joined.predicted_price) & (joined.predicted_price > 0)).all()
    if len(train_df) >= 1000:
        baseline = joined["size"] * (train_df.price / train_df["size"]).median()
        assert (
            abs(joined.predicted_price / joined.price - 1).median()
            <= 0.6 * abs(baseline / joined.price - 1).median()
        )


def check_explain_price_predictions(result, data_dir):
    check_predict_sale_price(result, data_dir)
    assert np.allclose(
        result.base_price + result.filter(like="_contribution").sum(axis=1),
        result.predicted_price,
    )
    joined = result.merge(
        _query_to_pandas(PRICE_MODEL_INPUTS, data_dir), on="property_code"
    )
    if len(joined) >= 500:
        assert joined.size_contribution.corr(joined.log_size) > 0.8
        assert joined.income_contribution.corr(joined.log_income) > 0.8


def check_predict_price_cut(result, data_dir):
    order_by = "ORDER BY snapshot_date, source_file, item_no"
    labels = _query_to_pandas(
        f"""SELECT property_code, last(price {order_by}) < first(price {order_by}) AS was_cut FROM listings
            WHERE property_code IS NOT NULL AND operation = 'sale' AND {is_positive_sql("size")}
                  AND price / size BETWEEN 500 AND 20000
            GROUP BY ALL HAVING count(DISTINCT snapshot_date) > 1 AND min(snapshot_date) >= DATE '2020-09-01'""",
        data_dir,
    )
    joined = _join_one_to_one(result, labels, ["property_code", "was_cut"])
    assert joined.cut_probability.between(0, 1).all()
    if len(joined) >= 500:
        score_diffs = np.subtract.outer(
            *(
                joined.cut_probability[joined.was_cut == label].to_numpy()
                for label in (True, False)
            )
        )
        assert (np.sign(score_diffs).mean() + 1) / 2 >= 0.62


def check_forecast_unemployment(result, data_dir):
    expected = _query_to_pandas(
        f"""WITH monthly AS (SELECT *, make_date(year, month, 1) AS month_start FROM ({UNEMPLOYMENT_MONTHLY}))
            SELECT ahead.*, registered
            FROM (SELECT district_id, neighborhood_id, arg_max(registered, month_start) AS last_value,
                         unnest([DATE '2020-10-01', DATE '2020-11-01', DATE '2020-12-01']) AS target
                  FROM monthly WHERE month_start < DATE '2020-10-01' GROUP BY district_id, neighborhood_id) AS ahead
            LEFT JOIN (SELECT *, month_start AS target FROM monthly) USING (district_id, neighborhood_id, target)""",
        data_dir,
    )
    joined = _join_one_to_one(
        result,
        expected.rename(columns={"target": "month_start"}),
        [*PLACE, "month_start", "registered"],
    )
    assert (np.isfinite(joined.forecast) & (joined.forecast >= 0)).all()
    observed = joined[joined.registered > 0]
    if len(observed) >= 100:
        errors = [
            abs(observed[column] / observed.registered - 1).median()
            for column in ("forecast", "last_value")
        ]
        assert errors[0] < 0.8 * errors[1]


def check_place_segments(result, data_dir):
    indicators = {
        "price": "median_price_m2",
        "income": "average_family_income",
        "unemployment": "unemployed_per_100",
    }
    joined = _join_one_to_one(
        result,
        _query_to_pandas(PLACE_INDICATORS, data_dir).dropna(
            subset=list(indicators.values())
        ),
        PLACE,
    )
    for name, column in indicators.items():
        assert np.allclose(
            joined[f"{name}_score"],
            (joined[column].rank(method="min") - 1) / len(joined),
        )
    points = joined.filter(like="_score")
    assert sorted(joined.segment.unique()) == list(
        range(min(5, len(points.drop_duplicates())))
    )
    if len(joined):
        distances = np.square(
            points.to_numpy()[:, None]
            - points.groupby(joined.segment).mean().to_numpy()
        ).sum(axis=2)
        assigned_distances = distances[range(len(joined)), joined.segment]
        assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
        assert (
            assigned_distances.sum()
            <= np.square(points - points.mean()).to_numpy().sum() / 2
        )


def check_learned_place_matcher(result, data_dir):
    joined = _join_one_to_one(
        result,
        _query_to_pandas(SUGGEST_PLACE_MATCHES, data_dir),
        ["district_n", "neighborhood_n"],
    )
    assert joined.confidence.between(0, 1).all()
    assert (joined.needs_review == (joined.confidence < 0.8)).all()
    typos = joined[joined.edit_distance.notna()]
    if len(typos) >= 100:
        assert (typos.neighborhood_id == typos.neighborhood_id_true).mean() >= 0.95


def _to_sorted_tuples(df: pd.DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, with all null values normalized to None."""
    sorted_df = df.sort_values(list(df.columns)).astype(object)
    return list(
        sorted_df.where(sorted_df.notna(), None).itertuples(index=False, name=None)
    )


def _flatten_json(item: dict, prefix: str = "") -> Iterator[tuple]:
    for name, value in item.items():
        yield from (
            _flatten_json(value, f"{prefix}{name}.")
            if isinstance(value, dict)
            else [(prefix + name, value)]
        )


def _load_json_objects(
    table: str, json_path: str, data_dir: str, prefix: str = ""
) -> dict[tuple, dict]:
    sql = f"SELECT source_file, item_no, item FROM ({zones.json_items_sql(table, json_path)}) WHERE json_type(item) = 'OBJECT'"
    items = zip(*run_sql(sql, data_dir).to_pydict().values())
    return {
        (name, item_no): dict(_flatten_json(json.loads(item)))
        for name, item_no, item in items
        if name.startswith(prefix)
    }


def check_carry_new_listing_fields(result, data_dir):
    known_fields = {name.replace("_", "") for name in ARCHIVED_LISTING_SCHEMA.names}
    for struct in ("detailed_type", "suggested_texts", "parking_space"):
        known_fields |= {
            f"{struct}.{name}".replace("_", "")
            for name in ARCHIVED_LISTING_SCHEMA[struct].dataType.names
        }
    objects = _load_json_objects("listing_files", "$", data_dir)
    valid_listings = _query_to_pandas(
        f"SELECT source_file, item_no FROM ({zones.LANDED_LISTINGS}) WHERE {zones.LISTING_FILTER}",
        data_dir,
    )
    expected = {}
    for listing_key in _to_sorted_tuples(valid_listings):
        non_null_fields = {
            path: value
            for path, value in objects[listing_key].items()
            if value is not None
        }
        new_fields = {
            path: value
            for path, value in non_null_fields.items()
            if path.lower() not in known_fields
        }
        expected |= {
            (*listing_key, path): value
            for path, value in (new_fields or {None: None}).items()
        }
    assert len(result) == len(expected)
    for source_file, item_no, _, path, text, number in _to_sorted_tuples(result):
        value = expected[source_file, item_no, path]
        assert value == (
            number
            if text is None
            else text if isinstance(value, str) else json.loads(text)
        )


def check_profile_landing_zone(result, data_dir):
    csv_lines_sql = f"SELECT fields FROM ({zones.CSV_LINES}) WHERE line_no > 0 AND file_name LIKE '%.csv'"
    datasets = {
        "listings": _load_json_objects("listing_files", "$", data_dir, "2020").values(),
        "unemployment": _load_json_objects(
            "unemployment_pages", "$.result.records", data_dir
        ).values(),
        "income": [
            dict(zip(INCOME_HEADER.values(), fields))
            for fields in run_sql(csv_lines_sql, data_dir)[0].to_pylist()
        ],
        **{
            name: run_sql(f"FROM {name}", data_dir).to_pylist()
            for name in LOOKUP_TABLE_NAMES
        },
    }

    def to_canonical_json(value) -> str:
        return json.dumps(
            json.loads(json.dumps(value), parse_int=float), sort_keys=True
        )

    values = defaultdict(list)
    for dataset, rows in datasets.items():
        for column, value in (cell for row in rows for cell in row.items()):
            values[dataset, column] += (
                [] if value is None else [to_canonical_json(value)]
            )
    assert values.keys() <= set(zip(result.dataset, result.column_name))
    for dataset, column, _, n_rows, n_null, n_distinct, samples in _to_sorted_tuples(
        result
    ):
        column_values = values[dataset, column]
        sample_values = set(map(to_canonical_json, json.loads(samples)))
        assert (n_rows, n_rows - n_null, n_distinct) == (
            len(datasets[dataset]),
            len(column_values),
            len(set(column_values)),
        )
        assert sample_values <= set(column_values) and len(sample_values) == min(
            10, n_distinct
        )


def check_score_place_recovery(result, data_dir):
    keys = ["district_n", "neighborhood_n"]
    observations = _query_to_pandas(RESOLVED_OBSERVATIONS, data_dir).dropna(
        subset="property_code"
    )
    latest = (
        observations.sort_values(["snapshot_date", "source_file", "item_no"])
        .groupby("property_code")
        .tail(1)
    )
    known_places = (
        observations[["property_code", *PLACE]]
        .dropna()
        .drop_duplicates()
        .drop_duplicates("property_code", keep=False)
    )
    cases = latest[latest.district_id.isna()][["property_code", *keys]].merge(
        known_places
    )
    cases["miss_kind"] = np.where(
        (cases[keys].fillna("") == "").any(axis=1), "missing_name", "unknown_name"
    )
    methods = {
        "position": (LOCATE_UNRESOLVED_LISTINGS, "property_code"),
        "spelling": (SUGGEST_PLACE_MATCHES, keys),
    }
    expected = []
    for method, (sql, join_keys) in methods.items():
        for kind, group in cases.merge(
            _query_to_pandas(sql, data_dir), "left", join_keys, suffixes=("_known", "")
        ).groupby("miss_kind"):
            n_predicted = group.district_id.count()
            n_correct = (
                (group[PLACE].to_numpy() == group.filter(like="_known").to_numpy())
                .all(axis=1)
                .sum()
            )
            precision_recall = (
                n_correct / n_predicted if n_predicted else None
            ), n_correct / len(group)
            expected.append(
                (method, kind, len(group), n_predicted, n_correct, *precision_recall)
            )
    assert _to_sorted_tuples(result) == expected


def check_update_exploitation_zone(result, data_dir):
    def build_union_cte(archive_table: str, landed_sql: str) -> str:
        return f"""{archive_table} AS (SELECT * REPLACE ('0' || source_file AS source_file) FROM main.{archive_table}
            UNION ALL BY NAME SELECT * REPLACE ('1' || source_file AS source_file) FROM ({landed_sql}))"""

    records_sql = f"FROM ({zones.LANDED_UNEMPLOYMENT_ROWS}) WHERE resource_id IS NOT NULL AND record_id IS NOT NULL"
    full_refresh_sql = f"""
WITH {build_union_cte("income_rows", zones.LANDED_INCOME_ROWS)}, {build_union_cte("unemployment_records", records_sql)},
     listings AS (FROM main.listings UNION ALL BY NAME
                  FROM (SELECT * EXCLUDE (district_n, neighborhood_n),
                               try_strptime(source_file[:10], '%Y_%m_%d')::DATE AS snapshot_date
                        FROM ({zones.LANDED_LISTINGS}) WHERE snapshot_date IS NOT NULL)
                  ANTI JOIN main.listings USING (source_file, item_no))
{LISTINGS_AS_OF_INDICATORS}"""
    initial_rows = {
        row[:2]: row
        for row in _to_sorted_tuples(
            _query_to_pandas(LISTINGS_AS_OF_INDICATORS, data_dir)
        )
    }
    assert _to_sorted_tuples(result) == [
        (
            *row,
            (
                "inserted"
                if row[:2] not in initial_rows
                else "unchanged" if initial_rows[row[:2]] == row else "restated"
            ),
        )
        for row in _to_sorted_tuples(_query_to_pandas(full_refresh_sql, data_dir))
    ]
