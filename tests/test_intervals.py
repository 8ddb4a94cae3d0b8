"""Tests for operating days, using hand-calculated cases and a brute-force reference implementation."""

import random
from collections import defaultdict

import pytest

from rigtally.operators import intervals
from rigtally.schemas import JOURNAL
from tests.comparison import assert_same_rows
from tests.samples import at, awkward_journal, make_dataframe


def january(day_and_time):
    return at(day_and_time and f"2023-01-{day_and_time}")


def make_journal_df(spark, *rows):
    return make_dataframe(
        spark,
        JOURNAL,
        [
            dict(
                zip(
                    JOURNAL.columns,
                    (line_no, activity, geounit, january(start), january(end)),
                )
            )
            for line_no, (activity, geounit, start, end) in enumerate(rows)
        ],
    )


def brute_force_chains(rows):
    """Return the interval chains for each activity, with each chain as a list of rows."""
    valid_rows = [
        r for r in rows if None not in (r["activity_id"], r["start_ts"], r["end_ts"])
    ]
    chains_by_activity = defaultdict(list)
    for row in sorted(valid_rows, key=lambda r: (r["start_ts"], r["line_no"])):
        chains = chains_by_activity[row["activity_id"]]
        if not chains or chains[-1][-1]["end_ts"].date() != row["start_ts"].date():
            chains.append([])
        chains[-1].append(row)
    return chains_by_activity


def days_of(chain):
    return (chain[-1]["end_ts"].date() - chain[0]["start_ts"].date()).days + 1


def brute_force_activities(rows):
    for activity, chains in brute_force_chains(rows).items():
        first = chains[0][0]
        last = chains[-1][-1]
        days = sum(map(days_of, chains))
        yield first["geounit"], activity, days, first["start_ts"], last["end_ts"]


def test_operating_days_match_hand_calculated_cases(spark):
    journal_df = make_journal_df(
        spark,
        ("single", "APG", "10 08:00", "10 17:00"),
        ("unsorted", "APG", "11 20:00", "13 04:00"),
        ("unsorted", "APG", "10 08:00", "11 06:00"),
        ("gap", "QTG", "10 08:00", "11 06:00"),
        ("gap", "QTG", "15 08:00", "15 10:00"),
        ("overlap", "ECP", "10 00:00", "14 00:00"),
        ("overlap", "ECP", "12 00:00", "13 00:00"),
        ("same day", None, "10 08:00", "10 09:00"),
        ("same day", "NAO", "10 12:00", "10 13:00"),
        ("reversed", "NAO", "12 00:00", "10 00:00"),
        ("tie", "APG", "10 08:00", "12 08:00"),
        ("tie", "APG", "10 08:00", "10 09:00"),
        ("no end", "APG", "10 08:00", None),
        (None, "APG", "10 08:00", "10 09:00"),
    )
    assert_same_rows(
        intervals.operating_days(journal_df).drop("oa_start").collect(),
        [
            ("APG", "single", 1, january("10 17:00")),
            ("APG", "unsorted", 4, january("13 04:00")),
            ("QTG", "gap", 3, january("15 10:00")),
            ("ECP", "overlap", 7, january("13 00:00")),
            (None, "same day", 1, january("10 13:00")),
            ("NAO", "reversed", -1, january("10 00:00")),
            ("APG", "tie", 4, january("10 09:00")),
        ],
    )


def test_source_order_breaks_ties(spark):
    journal_df = make_journal_df(
        spark,
        ("tie", "APG", "10 08:00", "10 09:00"),
        ("tie", "APG", "10 08:00", "12 08:00"),
    )
    activity = intervals.operating_days(journal_df).first()
    assert (activity.operating_days, activity.oa_end) == (3, january("12 08:00"))


@pytest.mark.parametrize("seed", range(3))
def test_merged_daily_summaries_match_brute_force(spark, seed):
    rows = awkward_journal(random.Random(seed), 1500)
    first_df, second_df = (
        intervals.summarize_days(make_dataframe(spark, JOURNAL, rows[i::2]))
        for i in (0, 1)
    )
    merged_df = intervals.merge_daily_summaries(
        intervals.merge_days(first_df.unionByName(second_df))
    )
    assert_same_rows(merged_df.collect(), brute_force_activities(rows))


def test_chain_can_span_multiple_partitions(spark, as_if_large):
    rows = awkward_journal(random.Random(9), 300)
    timestamps = {"start_ts": at("2023-03-10 08:00"), "end_ts": at("2023-03-10 09:00")}
    rows += [
        {"activity_id": "CATCH-ALL", "line_no": 10_000 + n, **timestamps}
        for n in range(900)
    ]
    expected = [
        (
            activity,
            chain_no,
            chain[0]["start_ts"].date(),
            chain[-1]["end_ts"].date(),
            len(chain),
            days_of(chain),
        )
        for activity, chains in brute_force_chains(rows).items()
        for chain_no, chain in enumerate(chains, start=1)
    ]
    assert_same_rows(
        intervals.interval_chains(make_dataframe(spark, JOURNAL, rows)).collect(),
        expected,
    )
