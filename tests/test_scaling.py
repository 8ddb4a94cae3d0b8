"""Tests for skew handling, distributed ordering, and physical query plans."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rigtally.operators import joins, ordering
from rigtally.plans.catalog import QUERIES
from tests.comparison import assert_same_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have null keys."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    return spark.range(0, 3000, numPartitions=40).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("4", 2), ("unused", 3), (None, 4)]
    return spark.createDataFrame(rows, "key string, n int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, lookup, how):
    salted_df = joins.salted_join(skewed, lookup, ["key"], how)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(lookup, "key", how).collect()
    )


def test_salted_join_distributes_duplicate_rows_and_null_keys(
    as_if_large, skewed, lookup
):
    df = joins.salted_join(skewed, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    key_partition_counts = Counter((row.key, row.task) for row in df.collect())
    assert max(key_partition_counts.values()) < 1000 / 3


def test_hot_keys_beyond_the_limit_are_still_joined(
    as_if_large, monkeypatch, skewed, lookup
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    salted_df = joins.salted_join(skewed, lookup, ["key"])
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(lookup, "key", "left").collect()
    )


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed, lookup, ["key"], "full")


def test_lookup_is_broadcast_only_below_size_threshold(
    as_if_large, monkeypatch, skewed, lookup
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "SortMergeJoin" not in get_executed_plan(
        joins.lookup_join(skewed, lookup, ["key"])
    )
    large_lookup_df = lookup.withColumn("note", F.repeat(F.lit("x"), 1000))
    assert "SortMergeJoin" in get_executed_plan(
        joins.lookup_join(skewed, large_lookup_df, ["key"])
    )


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    values = random.Random(0).sample(range(10_000), 700)
    df = spark.createDataFrame([(value,) for value in values], "x int")
    numbered_df = ordering.with_row_number(df, [F.desc("x")], "row_no", total="n")
    expected = [
        (x, 700, row_no)
        for row_no, x in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_running_sums_accumulate_across_partitions(spark, as_if_large):
    rng = random.Random(0)
    sizes = {"hot": 400, None: 200, **{f"small {size}": size for size in range(1, 20)}}
    weights = {
        group: [rng.randint(-3, 9) for _ in range(size)]
        for group, size in sizes.items()
    }
    expected = [
        (group, position, weight, running_sum, sum(values))
        for group, values in weights.items()
        for position, (weight, running_sum) in enumerate(
            zip(values, accumulate(values))
        )
    ]
    shuffled = [row[:3] for row in rng.sample(expected, len(expected))]
    df = spark.createDataFrame(shuffled, "grp string, place int, weight int")
    sums_df = ordering.with_ordered_sums(
        df,
        ["place"],
        running={"so_far": "weight"},
        totals={"all": "weight"},
        by=["grp"],
    )
    assert_same_rows(sums_df.collect(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "ticket_facts_preview",
        "variance_breakdown",
        "panel_correlation_tests",
        "conservation_audit",
    ],
)
def test_plans_avoid_python_udfs_and_cartesian_joins(spark, ordinary, name):
    plan = get_executed_plan(QUERIES[name](spark, ordinary))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)


def test_journal_is_aggregated_before_shuffle_by_activity(spark, ordinary):
    plan = get_executed_plan(QUERIES["activity_durations"](spark, ordinary))
    last_shuffle, first_shuffle = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", plan
    )
    assert (first_shuffle.count("#"), last_shuffle.count("#")) == (2, 1)


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(
    spark, ordinary, capsys
):
    QUERIES["reconcile_monthly"](spark, ordinary).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(business_line,WLES)" in plan
    assert "cost_center" not in plan and "well_name" not in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "name, filters",
    [
        (
            "reconcile_monthly",
            ["GreaterThanOrEqual(end_ts", "GreaterThanOrEqual(month_date"],
        ),
        ("period_total", ["EqualTo(geounit,APG)", "LessThan(end_ts"]),
        ("model_frame", ["In(geounit", "GreaterThanOrEqual(end_ts", "LessThan(end_ts"]),
        (
            "quarterly_panel",
            ["In(geounit", "LessThan(end_ts", "LessThanOrEqual(month_date"],
        ),
    ],
)
def test_geounit_and_month_filters_are_pushed_down(
    spark, ordinary, capsys, name, filters
):
    QUERIES[name](spark, ordinary).explain("formatted")
    pushed_filters = " ".join(re.findall("PushedFilters: .*", capsys.readouterr().out))
    assert [predicate for predicate in filters if predicate not in pushed_filters] == []
