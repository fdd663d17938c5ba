"""Test that sketches stay within their error bounds and searches match brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from starcask.functions.dates import UNKNOWN_DATE
from starcask.quality import duplicates
from starcask.reports import baskets, estimates
from tests.brute_force import components, near_pairs
from tests.comparison import collect_sorted_rows, run_statement
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module", params=["medium", "odd", "empty"])
def data_dir(request, data_root):
    if request.param == "medium":
        return str(data_root / "sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def lines(data_dir):
    return run_statement(data_dir, "price_billing_lines")


def _group_by_invoice(lines, *keys):
    grouped = defaultdict(list)
    for line in lines:
        if line["billing_id"] is not None:
            grouped[tuple(line[key] for key in keys)].append(line)
    return grouped


def _get_first_year(invoice):
    return min(
        (line["billed_at"].year for line in invoice if line["billed_at"]), default=None
    )


def test_active_customer_estimates_are_within_five_percent(spark, data_dir, lines):
    customers_by_group = defaultdict(list)
    for line in lines:
        if line["customer_id"] is not None and line["billed_at"]:
            for period in ("%Y-%m", "%Y", "all"):
                customers_by_group[
                    line["region"], f"{line['billed_at']:{period}}"
                ].append(line["customer_id"])
    actual = estimates.approx_active_customers(spark, data_dir)
    for region, period, count, estimate in actual.collect():
        customer_ids = customers_by_group.pop((region, period))
        assert count == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)
    assert not customers_by_group


def test_invoice_quantiles_are_within_rank_error_bound(spark, data_dir, lines):
    totals_by_year = defaultdict(list)
    for invoice in _group_by_invoice(lines, "billing_id").values():
        gross_amounts = [
            round(line["gross_amount"], 6)
            for line in invoice
            if line["gross_amount"] is not None
        ]
        if gross_amounts and _get_first_year(invoice):
            totals_by_year[_get_first_year(invoice)].append(
                round(sum(gross_amounts), 6)
            )
    actual = collect_sorted_rows(estimates.approx_invoice_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (y, p) for y in sorted(totals_by_year) for p in (50, 75, 90, 99)
    ]
    for year, percentile, count, estimate in actual:
        sorted_totals = sorted(totals_by_year[year])
        assert count == len(sorted_totals) and estimate in sorted_totals
        target_rank = count * percentile / 100
        tolerance = 0.002 * count + 1
        assert bisect_left(sorted_totals, estimate) + 1 - tolerance <= target_rank
        assert target_rank <= bisect_right(sorted_totals, estimate) + tolerance


def test_finds_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir, lines):
    keys = "customer_id", "employee_id", "product_id"
    counts = Counter(
        (key, line[key]) for line in lines for key in keys if line[key] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(lines)
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == len(lines) and counts[key] >= 0.009 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_audit_sample_is_uniform_within_each_stratum(spark, data_dir, lines):
    strata = defaultdict(dict)
    for (system, billing_id), invoice in _group_by_invoice(
        lines, "source_system", "billing_id"
    ).items():
        strata[system, _get_first_year(invoice)][billing_id] = len(invoice)
    sample = collect_sorted_rows(estimates.sample_invoices_for_audit(spark, data_dir))
    relative_ranks = []
    for stratum, line_counts in strata.items():
        sampled_rows = [row[2:] for row in sample if row[:2] == stratum]
        billing_ids = list(dict.fromkeys(row[1] for row in sampled_rows))
        assert len(billing_ids) == min(50, len(line_counts))
        assert sampled_rows == [
            (rank, key, line_counts[key], len(line_counts))
            for rank, key in enumerate(billing_ids, 1)
        ]
        relative_ranks += [
            (sorted(line_counts).index(key) + 0.5) / len(line_counts)
            for key in billing_ids
        ]
    assert len(relative_ranks) == len(sample)
    assert (
        not relative_ranks
        or abs(mean(relative_ranks) - 0.5) <= 1.5 / len(relative_ranks) ** 0.5
    )


def test_audit_sample_is_independent_of_row_order(spark, odd_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    first, second = (
        estimates.sample_invoices_for_audit(spark, d, 3)
        for d in (odd_dir, reversed_dir)
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_frequent_itemsets_match_depth_first_search(spark, data_dir):
    baskets_by_product = defaultdict(set)
    for row in run_statement(data_dir, "basket_contents"):
        baskets_by_product[row["product_id"]].add(row["basket"])
    all_baskets = set().union(*baskets_by_product.values())

    def find_itemsets(itemset, basket_ids):
        if len(itemset) > 1:
            yield ",".join(map(str, itemset)), len(itemset), len(basket_ids), len(
                basket_ids
            ) / len(all_baskets)
        for product in baskets_by_product:
            common_baskets = (
                basket_ids & baskets_by_product[product]
                if not itemset or product > itemset[-1]
                else set()
            )
            if len(common_baskets) >= 5 and len(common_baskets) * 500 >= len(
                all_baskets
            ):
                yield from find_itemsets([*itemset, product], common_baskets)

    assert collect_sorted_rows(
        baskets.frequent_product_sets(spark, data_dir)
    ) == sorted(find_itemsets([], all_baskets))


def _get_customer_match_attributes(data_dir):
    for row in run_statement(data_dir, "clean_customer_master"):
        if row["customer_id"] is not None:
            name = (row["full_name"] or "").upper().replace(" ", "").replace(",", "")
            yield row["customer_id"], name, row["birth_date"], row["zipcode"]


def test_similar_customers_match_brute_force_comparison(spark, data_dir):
    candidates = [
        row[:3]
        for row in _get_customer_match_attributes(data_dir)
        if row[1] and row[2] != UNKNOWN_DATE
    ]
    assert collect_sorted_rows(
        duplicates.match_similar_customers(spark, data_dir)
    ) == near_pairs(candidates)


def test_duplicate_clusters_match_connected_components(spark, data_dir):
    customers = list(_get_customer_match_attributes(data_dir))
    edges = [(customer[0], customer[0]) for customer in customers]
    for a, b in combinations(customers, 2):
        if (
            a[1]
            and a[1] == b[1]
            and {*a[2:]} & {*b[2:]} - {UNKNOWN_DATE, "00000", None}
        ):
            edges.append((a[0], b[0]))
    roots = components(edges)
    cluster_sizes = Counter(roots.values())
    expected = sorted(
        (customer_id, root, cluster_sizes[root]) for customer_id, root in roots.items()
    )
    assert (
        collect_sorted_rows(duplicates.cluster_duplicate_customers(spark, data_dir))
        == expected
    )
