"""Queries on the monthly panel, which relates revenue to crew effort."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.operations import build_panel
from rigtally.jobs.review import review_geounits
from rigtally.operators import panel
from rigtally.plans.inputs import load_facts, stage_facts, load_scoped_ledger
from rigtally.presets import FOCUS_GEOUNITS, PANEL_MONTHS, REVIEWS
from rigtally.schemas import CAPACITY
from rigtally.session import run_together
from rigtally.sources.tables import load


def monthly_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ticket and ledger revenue and both cell-month measures by focus geounit and month."""
    return build_panel(
        spark, input_dir, stage_facts(_load_panel_facts(spark, input_dir))
    ).table


def quarterly_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the monthly panel into quarterly totals."""
    return panel.quarterly_panel(_load_panel(spark, input_dir))


def panel_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank geounits by the correlation between revenue and cell-months."""
    return panel.compute_geounit_correlations(_load_panel(spark, input_dir))


def panel_correlation_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test the significance of each revenue/cell-month correlation, by geounit and overall."""
    return panel.compute_correlation_significance(_load_panel(spark, input_dir))


def geounit_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report revenue, bookings, effort and unmatched tickets by geounit for each review preset."""

    def run_review(preset: str) -> DataFrame:
        review = review_geounits(spark, input_dir, *REVIEWS[preset]).table
        return review.select(F.lit(preset).alias("selection"), "*")

    reviews = run_together(
        spark, {preset: partial(run_review, preset) for preset in REVIEWS}
    )
    return reduce(DataFrame.unionByName, reviews.values())


def _load_panel_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_facts(spark, input_dir, FOCUS_GEOUNITS, PANEL_MONTHS)


def _load_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    return panel.monthly_panel(
        _load_panel_facts(spark, input_dir),
        load_scoped_ledger(spark, input_dir),
        load(spark, input_dir, CAPACITY),
    )
