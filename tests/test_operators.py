"""Test the generic operators against brute-force references on multi-partition data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from starcask.operators import itemsets, ordering
from starcask.operators.constraints import KeyConstraint, count_key_violations
from starcask.operators.graph import connected_components
from starcask.operators.joins import lookup, salted_join
from starcask.operators.rows import conform_to_schema
from starcask.operators.rules import best_rule_join
from starcask.operators.similarity import find_similar_pairs
from starcask.operators.sketches import MAX_ERROR, find_frequent_values
from starcask.operators.temporal import as_of_join, build_validity_ranges
from starcask.sources.schemas import BIGINT, TEXT, struct
from tests.brute_force import components, near_pairs
from tests.comparison import sort_rows, collect_sorted_rows
from tests.tables import ts, make_df, make_skewed_keys

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def moments():
    """Return timestamps around bucket boundaries and far outside the bucketed range, plus a null."""
    near_boundaries = [
        ts("2019-12-20") + timedelta(days=6 * step, hours=step % 2)
        for step in range(14)
    ]
    return [
        ts("1700-01-01"),
        ts("1989-12-31"),
        *near_boundaries,
        ts("2060-01-02"),
        ts("2400-01-01"),
        None,
    ]


def test_unordered_row_numbers_are_contiguous(spark):
    numbered_df = ordering.number_rows(
        spark.range(0, 1000, 1, 7).filter("id % 3 = 0"), "key", 10
    )
    keys, ids = zip(*collect_sorted_rows(numbered_df))
    assert list(keys) == list(range(10, 344))
    assert sorted(ids) == list(range(0, 1000, 3))


def test_row_numbers_from_partition_counts_are_contiguous_with_empty_partitions(spark):
    df = spark.range(0, 500, 1, 3).selectExpr("id", "nullif(id % 7, 0) AS team")
    counts = dict(df.groupBy(ordering.hash_partition("team", 11)).count().collect())
    sizes = [counts.get(partition_id, 0) for partition_id in range(11)]
    keys, ids, _ = zip(
        *collect_sorted_rows(ordering.number_counted_rows(df, "key", "team", sizes, 10))
    )
    assert list(keys) == list(range(10, 510))
    assert sorted(ids) == list(range(500))


@pytest.mark.parametrize("partitions", [1, 5])
def test_ordered_row_numbers_do_not_depend_on_partitioning(spark, chance, partitions):
    values = [chance.choice([7, chance.randrange(100)]) for _ in range(300)]
    df = make_df(spark, "value int", zip(values)).repartition(partitions)
    numbered_df = ordering.number_rows(df, "key", order=["value"])
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(values), 1))


def test_ranks_leave_gaps_after_ties_across_partitions(spark, chance):
    rows = [
        (chance.choice("aab") if n % 9 else None, chance.choice([5, 5, n]))
        for n in range(200)
    ]
    df = make_df(spark, "team string, score int", rows).repartition(6)
    expected = [
        (t, s, 1 + sum(t == team and score > s for team, score in rows))
        for t, s in rows
    ]
    assert collect_sorted_rows(
        ordering.rank_within(df, ["team"], "score", "rank")
    ) == sort_rows(expected)


def test_running_total_accumulates_across_partitions(spark, chance):
    amounts = [chance.choice([None, chance.randint(-5, 50)]) for _ in range(200)]
    df = make_df(spark, "id int, amount int", enumerate(amounts)).repartition(4)
    totals_df = ordering.running_total(df, ["id"], "amount")
    expected_totals = list(accumulate(amount or 0 for amount in amounts))
    assert collect_sorted_rows(
        totals_df.select("position", "running_total", "grand_total")
    ) == [
        (position, total, expected_totals[-1])
        for position, total in enumerate(expected_totals, 1)
    ]


def test_nulls_are_filled_across_partitions_but_not_across_groups(spark):
    rows = [("a", n, n if n in (3, 4, 180) else None) for n in range(200)]
    rows += [("b", 1, None), (None, 1, None), (None, 2, 2)]
    df = make_df(spark, "team string, step int, value int", rows).repartition(4)
    filled_df = ordering.fill_nearest_non_null(
        df, ["team"], ["step"], "value", "before", "after"
    )

    def find_nearest_non_null(team, step):
        non_null = [
            value
            for row_team, _, value in rows
            if row_team == team and value is not None
        ]
        before = [v for v in non_null if v <= step]
        after = [v for v in non_null if v >= step]
        return max(before, default=None), min(after, default=None)

    assert collect_sorted_rows(filled_df) == sort_rows(
        (*row, *find_nearest_non_null(*row[:2])) for row in rows
    )


@pytest.mark.parametrize("undated_takes_latest", [False, True])
def test_as_of_join_selects_latest_version_at_event_time(
    spark, chance, moments, undated_takes_latest
):
    versions = [
        (chance.choice([1, 2, None]), chance.choice(moments), n) for n in range(40)
    ]
    events = [(key, event_time) for key in (1, 2, 3, None) for event_time in moments]

    def get_version_as_of(key, event_time):
        event_time = event_time or (
            ts("9999-01-01") if undated_takes_latest else ts("0001-01-01")
        )
        candidates = [
            (t, n) for k, t, n in versions if key and k == key and t and t <= event_time
        ]
        return max(candidates, default=(None, None))

    history_df = make_df(
        spark, "key int, valid_from timestamp_ntz, number int", versions
    )
    joined_df = as_of_join(
        make_df(spark, "key int, moment timestamp_ntz", events),
        build_validity_ranges(history_df, ["key"], prefer=["number"]),
        ["key"],
        "moment",
        undated_takes_latest,
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*event, *get_version_as_of(*event)) for event in events
    )


def test_best_rule_join_selects_eligible_rule_with_highest_threshold(
    spark, chance, moments
):
    thresholds = [0, 10, 10, 20, 30, None]
    rules = [
        (n, *chance.choices(moments, k=2), chance.choice(thresholds)) for n in range(60)
    ]
    events = [
        (event_time, amount)
        for event_time in moments
        for amount in (-1, 0, 10, 19, 99, None)
    ]

    def find_best_rule(event_time, amount):
        eligible = [
            (threshold, rule_id)
            for rule_id, start, end, threshold in rules
            if None not in (event_time, amount, start, threshold)
            and start <= event_time
            and (end is None or event_time < end)
            and amount >= threshold
        ]
        return *reversed(max(eligible, default=(None, None))), len(eligible) or None

    rule_schema = (
        "rule int, valid_from timestamp_ntz, valid_to timestamp_ntz, least int"
    )
    joined_df = best_rule_join(
        make_df(spark, "moment timestamp_ntz, amount int", events),
        make_df(spark, rule_schema, rules),
        "moment",
        "amount",
        "least",
        prefer=["rule"],
        over_eligible={"eligible": F.count("*")},
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*event, *find_best_rule(*event)) for event in events
    )


@pytest.mark.parametrize("heavy", [{}, {1: 1_024}, {None: 3}, {1: 2, 3: 9, None: 4}])
def test_salting_preserves_lookup_results(spark, chance, heavy):
    rows = [(n, chance.choice([1, 1, 2, 3, None])) for n in range(100)]
    lookup_df = make_df(
        spark, "key int, label string", [(1, "a"), (2, "b"), (None, "never")]
    )
    heavy = make_skewed_keys(spark, heavy)
    joined_df = lookup(
        make_df(spark, "id int, key int", rows),
        lookup_df,
        "key",
        heavy,
        spread_by=["id"],
    )
    assert collect_sorted_rows(joined_df) == [
        (n, key, {1: "a", 2: "b"}.get(key)) for n, key in rows
    ]


@pytest.mark.parametrize(
    "heavy",
    [
        ({1: 1_024}, {}),
        ({}, {1: 5, None: 2}),
        ({1: 3}, {2: 7}),
        ({1: 4, 2: 2, None: 2}, {1: 4, 2: 6, 3: 2}),
    ],
)
def test_salting_preserves_join_results(spark, chance, heavy):
    left, right = (
        [(chance.choice([1, 2, 3, None]), n % 7) for n in range(40)] for _ in "ab"
    )
    input_dfs = make_df(spark, "key int, a int", left), make_df(
        spark, "key int, b int", right
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key and left_key == right_key
    ]
    heavy = [make_skewed_keys(spark, salt_counts) for salt_counts in heavy]
    assert collect_sorted_rows(
        salted_join(*input_dfs, "key", *heavy, spread_by=["a", "b"])
    ) == sorted(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, chance):
    chain = chance.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(999, n) for n in range(300, 340)]]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    components_df = connected_components(
        make_df(spark, "a int, b int", [*edges, (700, None)])
    )
    assert collect_sorted_rows(components_df) == sorted(
        (n, root) for n, root in components(edges).items() if n != root
    )


@pytest.mark.parametrize("crowd", [1_000, 0], ids=["one cut", "repeated cuts"])
def test_similar_pairs_match_brute_force_within_edit_distance_two(spark, chance, crowd):
    def make_random_string(length):
        return "".join(chance.choices("ab😀", k=length))

    names = [make_random_string(chance.randint(1, 9)) for _ in range(150)]
    names += ["shop" + make_random_string(chance.randint(4, 6)) for _ in range(350)]
    rows = [(chance.randrange(450), name, int(chance.random() < 0.1)) for name in names]
    df = make_df(
        spark, "id int, name string, town int", [*rows, (None, "a", 0), (1, "a", None)]
    )
    assert collect_sorted_rows(
        find_similar_pairs(df, "id", "name", "town", crowd)
    ) == near_pairs(rows)


@pytest.fixture
def baskets(chance):
    return [set(chance.choices(range(9), k=chance.randint(1, 8))) for _ in range(80)]


def _make_distinct_baskets(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = make_df(
        spark,
        "basket int, item int",
        [*rows, *rows[:9], (None, 1), (None, 2), (999, None)],
    )
    return itemsets.distinct_baskets(itemsets.gather_baskets(df, ["basket"], "item"))


@pytest.mark.parametrize("wide", [3, 100])
def test_pairs_are_counted_once_per_basket(spark, baskets, wide):
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = itemsets.pair_counts(_make_distinct_baskets(spark, baskets), wide)
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items()
    )


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    itemsets_df = itemsets.find_frequent_itemsets(
        _make_distinct_baskets(spark, baskets), 3
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 3
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 125 = 1 THEN -2 WHEN id % 7 > 0 THEN id END"
    df = spark.range(0, 500_000, 1, 9).selectExpr("id", f"{key_expr} AS key")
    ((column, frequent_value, estimate, total),) = find_frequent_values(
        df, ["id", "key"], 0.01
    ).collect()
    assert (column, frequent_value, total) == ("key", -1, 500_000)
    assert estimate == pytest.approx(5_000, abs=MAX_ERROR * total)


def test_counts_rows_violating_key_constraints(spark):
    valid_day = date(2020, 1, 1)
    orphan_day = date(2020, 1, 2)
    tables = {
        "days": make_df(spark, "day date", [(valid_day,), (None,)]),
        "sales": make_df(
            spark,
            "id int, day date",
            [(1, valid_day), (1, orphan_day), (2, orphan_day), (3, None)],
        ),
        "returns": make_df(spark, "sale int", []),
    }
    constraints = [
        KeyConstraint("days", "day"),
        KeyConstraint("sales", "id"),
        KeyConstraint("sales", "day", "days"),
        KeyConstraint("returns", "sale", "sales"),
    ]
    assert collect_sorted_rows(count_key_violations(tables, constraints)) == [
        ("days", "day", "primary", 1),
        ("returns", "sale", "foreign", 0),
        ("sales", "day", "foreign", 2),
        ("sales", "id", "primary", 2),
    ]


@pytest.mark.parametrize(
    ("more", "violations"), [([], 0), ([None], 1), ([63], 2), ([-64] * 2, 3)]
)
def test_detects_duplicate_primary_key_at_any_bitmask_position(spark, more, violations):
    df = make_df(
        spark, "id bigint", zip([*range(-70, 130), 2**63 - 1, -(2**63), *more])
    )
    violations_df = count_key_violations({"sales": df}, [KeyConstraint("sales", "id")])
    assert collect_sorted_rows(violations_df) == [
        ("sales", "id", "primary", violations)
    ]


def test_conform_to_schema_renames_casts_and_adds_missing_columns(spark):
    source_df = make_df(spark, "extra int, code string", [(0, "07")])
    conformed_df = conform_to_schema(
        source_df, struct(id=BIGINT, label=TEXT), names={"id": "code"}
    )
    assert conformed_df.dtypes == [("id", "bigint"), ("label", "string")]
    assert collect_sorted_rows(conformed_df) == [(7, None)]
