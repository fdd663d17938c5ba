"""Test model outputs against brute-force references and model quality on holdout sales."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from starcask.models import demand, lapse, recommend, segments
from tests.comparison import (
    STATEMENTS,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    run_statement,
)
from tests.tables import ts, write_tables


def _load_sales(data_dir, *required_columns):
    lines = run_statement(data_dir, "price_billing_lines")
    dated_lines = [
        {**line, "day": line["billed_at"].date()} for line in lines if line["billed_at"]
    ]
    return [
        line
        for line in dated_lines
        if None not in [line[name] for name in required_columns]
    ]


def _group_by(key, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def _get_last_day(lines):
    return max((line["day"] for line in lines), default=date(2000, 1, 1))


def test_segmentation_computes_rfm_for_every_paying_customer(spark, any_dir):
    paid_lines = [
        line
        for line in _load_sales(any_dir, "customer_id", "gross_amount")
        if line["gross_amount"] > 0
    ]
    actual = collect_sorted_rows(segments.segment_customers(spark, any_dir))
    expected = [
        (
            customer,
            (_get_last_day(paid_lines) - _get_last_day(customer_lines)).days,
            len({line["day"] for line in customer_lines}),
            sum(line["gross_amount"] for line in customer_lines),
        )
        for customer, customer_lines in _group_by("customer_id", paid_lines).items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row[4] for row in actual} <= {1, 2, 3, 4, 5}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    rows = np.array(
        collect_sorted_rows(segments.segment_customers(spark, str(data_root / scale)))
    )
    log_features = np.log1p(rows[:, 1:4])
    labels = rows[:, 4].astype(int) - 1
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
    assert centroids[:, 2].argmax() == 0


def test_forecast_includes_actuals_and_baselines(spark, any_dir):
    units = Counter()
    for line in _load_sales(any_dir, "product_id", "quantity"):
        month = line["day"].year * 12 + line["day"].month - 1
        units[line["product_id"], month] += max(line["quantity"], 0)
    holdout_start = max((month for _, month in +units), default=0) - 11
    expected = [
        (
            product,
            date(month // 12, month % 12 + 1, 1),
            units[product, month],
            sum(
                units[product, train_month]
                for train_month in range(holdout_start - 12, holdout_start)
            )
            / 12,
        )
        for product in {product for product, month in +units if month < holdout_start}
        for month in range(holdout_start, holdout_start + 12)
    ]
    rows = collect_sorted_rows(demand.forecast_monthly_demand(spark, any_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < np.inf for row in rows)


def test_forecast_outperforms_flat_baseline(spark, large_dir):
    rows = collect_sorted_rows(demand.forecast_monthly_demand(spark, large_dir))
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert abs(forecast - actual).sum() < 0.9 * abs(baseline - actual).sum()


@pytest.mark.parametrize("boom", [1, 50])
def test_forecast_captures_seasonality_without_holdout_leakage(spark, tmp_path, boom):
    def make_row(year, month):
        units = month * (boom if year == 2022 else 1)
        return year * 12 + month, 1, ts(f"{year}-{month:02}-15"), 1, 1, 1, units, "N"

    rows = [
        make_row(year, month) for year in (2020, 2021, 2022) for month in range(1, 13)
    ]
    forecast_df = demand.forecast_monthly_demand(
        spark, write_tables(tmp_path, billing_legacy=rows)
    )
    assert [row[4] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        list(range(1, 13))
    )


def test_price_elasticity_matches_numpy_fit(spark, any_dir):
    lines = _load_sales(any_dir, "quantity", "unit_price")
    valid_lines = [
        line for line in lines if line["quantity"] > 0 and line["unit_price"] > 0
    ]
    expected = []
    for product, product_lines in _group_by("product_id", valid_lines).items():
        x, y = np.log(
            [(line["unit_price"], line["quantity"]) for line in product_lines]
        ).T
        if len(product_lines) >= 30 and np.ptp(x) and np.ptp(y):
            expected.append(
                (
                    product,
                    len(product_lines),
                    *np.polyfit(x, y, 1),
                    np.corrcoef(x, y)[0, 1] ** 2,
                )
            )
    assert_same_rows(
        collect_sorted_rows(demand.fit_price_elasticity(spark, any_dir)), expected
    )


def test_lapse_scores_cover_every_customer_with_history(spark, any_dir):
    lines = _load_sales(any_dir, "customer_id")
    cutoff = _get_last_day(lines) - timedelta(365)
    expected = []
    for customer, customer_lines in _group_by("customer_id", lines).items():
        purchase_days = {
            line["day"] for line in customer_lines if line["day"] <= cutoff
        }
        if purchase_days:
            recency = (cutoff - max(purchase_days)).days
            expected.append(
                (
                    customer,
                    len(purchase_days),
                    recency,
                    _get_last_day(customer_lines) <= cutoff,
                )
            )
    actual = collect_sorted_rows(lapse.predict_customer_lapse(spark, any_dir))
    assert [row[:4] for row in actual] == sorted(expected)
    assert all(0 <= row[4] <= 1 for row in actual)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lapse_model_meets_auc_threshold(spark, data_root, scale):
    scores = (
        lapse.predict_customer_lapse(spark, str(data_root / scale))
        .toArrow()
        .to_pandas()
    )
    num_lapsed = scores.lapsed.sum()
    num_retained = (~scores.lapsed).sum()
    mann_whitney_u = (
        scores.lapse_score.rank()[scores.lapsed].sum()
        - num_lapsed * (num_lapsed + 1) / 2
    )
    assert mann_whitney_u / (num_lapsed * num_retained) >= 0.85


def _split_purchases(data_dir):
    """Return each customer's products in the training and holdout (last 365 days of sales) periods."""
    statement = f"""
        SELECT DISTINCT customer_id, product_id,
               billed_at::DATE > max(billed_at::DATE) OVER () - 365
        FROM ({STATEMENTS["unify_billing_lines"]})
        WHERE COLUMNS(['customer_id', 'product_id', 'billed_at']) IS NOT NULL AND quantity > 0"""
    splits = defaultdict(set), defaultdict(set)
    for customer, product, is_holdout in map(
        dict.values, run_sql(data_dir, statement).to_pylist()
    ):
        splits[is_holdout][customer].add(product)
    return splits


def test_recommends_top_five_unpurchased_products_per_customer(spark, any_dir):
    train, holdout = _split_purchases(any_dir)
    known_products = set().union(*train.values())
    recommendations = _group_by(
        0, collect_sorted_rows(recommend.recommend_products(spark, any_dir))
    )
    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        rows = recommendations[customer]
        assert [row[1] for row in rows] == list(
            range(1, min(5, len(known_products - purchased)) + 1)
        )
        assert len({row[2] for row in rows} & (known_products - purchased)) == len(rows)
        assert [row[3] for row in rows] == sorted(
            (row[3] for row in rows), reverse=True
        )
        assert all(row[4] == (row[2] in holdout[customer]) for row in rows)


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train, holdout = _split_purchases(large_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular_products if p not in purchased][:5]
            )
        )
        for customer, purchased in train.items()
    )
    model_hits = (
        recommend.recommend_products(spark, large_dir).where("bought_later").count()
    )
    assert model_hits > 1.15 * baseline_hits


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (lapse.predict_customer_lapse, "lapsed"),
        (recommend.recommend_products, "bought_later"),
    ],
)
def test_holdout_year_does_not_leak_into_predictions(spark, tmp_path, model, outcome):
    last_day = ts("2022-12-31")

    def generate_purchases(seed, count, days_back):
        choice = random.Random(seed).choice
        timestamps = [last_day - timedelta(choice(days_back)) for _ in range(count)]
        return [
            (billed_at, choice(range(150)), 1, choice(range(30)))
            for billed_at in timestamps
        ]

    def run_model(seed):
        holdout = [
            (last_day, 0, 1, 0),
            *generate_purchases(seed, 100 * seed, range(365)),
        ]
        sales = enumerate(generate_purchases(0, 600, range(365, 1_400)) + holdout)
        lines = [(billing_id, billing_id, *sale, 1, "N") for billing_id, sale in sales]
        return model(spark, write_tables(tmp_path / str(seed), billing_legacy=lines))

    first_df, second_df = run_model(1), run_model(3)
    assert first_df.where(outcome).count() != second_df.where(outcome).count()
    assert_same_rows(
        collect_sorted_rows(first_df.drop(outcome)),
        collect_sorted_rows(second_df.drop(outcome)),
    )
