"""Tests for label encoding, feature scoring and data splits."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rigtally.operators import features
from rigtally.plans.inputs import load_scoped_ledger
from rigtally.plans.inputs_sql import SCOPED_LEDGER
from rigtally.plans.ledger import ledger_random_split
from tests.comparison import assert_matches_sql


def test_label_encoding_uses_code_point_order(spark):
    values = ["b", "Unknown", "A", "a", "b", "\U0001f6e2", "\uff5e"]
    df = spark.createDataFrame(enumerate(values), "place int, x string")
    encoded_df = features.label_encode(
        df, features.build_encoding_table(df, ["x"]), ["x"]
    )
    assert [row.x for row in encoded_df.orderBy("place").collect()] == [
        3,
        1,
        0,
        2,
        3,
        5,
        4,
    ]


def test_mutual_information_ranks_predictive_feature_above_row_id(spark):
    df = spark.range(3200).selectExpr(
        "double(id % 2) AS y",
        "string(id % 2) AS cause",
        "string(id) AS row_id",
        "'x' AS constant",
    )
    scores_df = features.rank_by_mutual_information(
        df, ["constant", "row_id", "cause"], "y", selected=1
    )
    cause, row_id, constant = scores_df.orderBy("rank_no").collect()
    assert tuple(cause) == ("cause", pytest.approx(math.log(2)), 1, True)
    assert 0 < row_id.score < 0.01
    assert tuple(constant) == ("constant", 0.0, 3, False)


@pytest.mark.parametrize("rows, fitted", [(1, 0), (4, 3), (5, 4), (35, 28)])
def test_ordered_holdout_rounds_down(spark, rows, fitted):
    split = features.ordered_holdout(spark.range(rows), ["id"]).orderBy("id").collect()
    assert [row.data_split for row in split] == ["fit"] * fitted + ["validate"] * (
        rows - fitted
    )


def test_random_split_preserves_rows(spark, awkward):
    ledger_df = ledger_random_split(spark, awkward).drop("data_split")
    assert_matches_sql(ledger_df, awkward, SCOPED_LEDGER)


def test_random_split_maintains_test_fraction_per_geounit_and_month(spark, ordinary):
    groups = defaultdict(list)
    for row in ledger_random_split(spark, ordinary).distinct().collect():
        for group in (
            "all",
            ("geounit", row.geounit),
            ("month", str(row.month_date)[:7]),
        ):
            groups[group].append(row.data_split == "test")
    for test_flags in groups.values():
        assert abs(sum(test_flags) / len(test_flags) - 0.2) <= 2 / math.sqrt(
            len(test_flags)
        )


def test_random_split_depends_on_seed_not_partitioning(spark, awkward):
    def count_split_rows(df, seed):
        return Counter(map(repr, features.random_split(df, seed=seed).collect()))

    ledger_df = load_scoped_ledger(spark, awkward)
    reordered_df = ledger_df.repartition(7).sortWithinPartitions(F.desc("geounit"))
    assert count_split_rows(ledger_df, 42) == count_split_rows(reordered_df, 42)
    assert count_split_rows(ledger_df, 42) != count_split_rows(ledger_df, 43)
