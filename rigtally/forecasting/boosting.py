"""Gradient-boosted trees with squared-error loss and early stopping.

Rows are binned once and cached as blocks of arrays, along with their running predictions. Each
tree level is one Spark job: tasks compute partial histograms, a shuffle merges them, and only the
best splits are collected to the driver. Fits on the same rows share these jobs. A single fit skips
the shuffle for its small top-level histograms and collects them, up to a fixed budget. Large splits
use histogram subtraction: only the smaller child is aggregated, and its sibling is derived from
the parent. Data that fits in one task needs no shuffle, so one job grows a whole tree.

Cut points, subsamples and splits follow ``GBTRegressor``, which has no patience setting, cannot
share work between fits, and caches several objects per row in every round.
"""

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, count, cycle
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rigtally.forecasting.blocks import advance, draw, compute_histogram, pack
from rigtally.forecasting.trees import (
    Tree,
    as_one_model,
    find_best_splits,
    compute_cut_points,
)
from rigtally.presets import SEED
from rigtally.session import run_together
from rigtally.sources.scratch import ensure_shared_dir

NUMBERS = "_numbers"

# Number of rounds presampled for a fit with early stopping. It is fixed so that the validation
# rows cannot influence how any tree is grown.
OPENING_ROUNDS = 100
ROUNDS_PER_CHECKPOINT = 25
# Approximate sample size for computing bin thresholds. The trees still train on all rows.
CUT_SAMPLE_ROWS = 10_000
# Target rows per task, counting each row once per fit. Capped at one task per core.
ROWS_PER_TASK = 600_000
# Fits per split-selection task, batched because every task also sends its metrics to the driver.
FITS_PER_TASK = 4
# Maximum histogram bins (32 bytes each) that a fit collects across all its tasks and rounds.
COLLECTED_BINS = 1_500_000

# Per-fit state sent to tasks: the tree being grown and the minimum number of rows per leaf.
_TreeSpecs = Mapping[int, tuple[Tree, int]]


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters. Without ``patience``, all ``max_rounds`` are fitted and kept.

    The first tree is the initial model, and later trees are scaled by ``learning_rate``. There
    is no L2 penalty on leaves; ``min_leaf_rows`` regularizes them instead.
    """

    max_rounds: int
    learning_rate: float = 0.1
    tree_depth: int = 3
    subsample: float = 1.0
    min_leaf_rows: int = 20
    patience: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        counts_valid = (
            self.max_rounds >= 1 and self.min_leaf_rows >= 1 and self.tree_depth >= 0
        )
        if not (
            counts_valid and 0 < self.learning_rate <= 2 and 0 < self.subsample <= 1
        ):
            raise ValueError(f"Boosting settings are out of range: {self}")


@dataclass(frozen=True)
class BoostedTrees:
    """A model truncated at its best round, with the RMSE per round until training stopped.

    ``explained`` is the reduction in training MSE attributed to each feature.
    """

    model: GBTRegressionModel
    explained: Sequence[float]
    train_rmse: Sequence[float] = ()
    validation_rmse: Sequence[float] = ()


@dataclass(frozen=True)
class _RoundResult:
    """One round's tree and the ensemble's mean squared errors after adding it."""

    tree: Tree
    train_mse: float
    validation_mse: float | None


def find_early_stopping_rounds(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best round (the earliest on ties) and the round where early stopping triggers.

    Rounds are zero-based. The stopping round may lie beyond ``errors``; later errors are ignored.
    """
    best_round = 0
    for round_no, error in enumerate(errors):
        if round_no > best_round + patience:
            break
        if error < errors[best_round]:
            best_round = round_no
    return best_round, best_round + patience


def fit_boosted_trees(
    rows: DataFrame, param_grid: Sequence[BoostSettings]
) -> list[BoostedTrees]:
    """Fit one model per ``param_grid`` entry on materialized rows, at least one with ``is_train``.

    Each row has a float32 feature array ``NUMBERS``, a float32 ``label`` centred on the training
    mean, a weight ``copies`` and a hash ``place``. Validation rows only determine how many rounds
    to keep; without any, all ``max_rounds`` are fitted and kept.
    """
    spark = rows.sparkSession
    is_train = F.col("is_train")
    train_weight = F.when(is_train, F.col("copies"))
    totals = rows.agg(
        F.count("*").alias("rows"),
        F.count_if(is_train).alias("train_rows"),
        F.sum(train_weight).alias("train_weight"),
        F.sum(F.when(~is_train, F.col("copies"))).alias("validation_weight"),
        (F.sum(train_weight * F.pow("label", 2)) / F.sum(train_weight)).alias(
            "variance"
        ),
        F.min(F.when(is_train, F.col("place"))).alias("first_place"),
    ).first()
    rows = rows.withColumns(
        {"values": F.col(NUMBERS), "always_drawn": F.col("place") == totals.first_place}
    )
    samples = {
        seed: _sample_cut_points(rows, totals, seed)
        for seed in {settings.seed for settings in param_grid}
    }
    fits = {
        n: _FitState(settings, totals, samples[settings.seed])
        for n, settings in enumerate(param_grid)
    }
    ensure_shared_dir(spark)
    _run_boosting_rounds(
        _build_blocks(rows, fits, totals.rows),
        fits,
        totals.rows * len(fits) <= ROWS_PER_TASK,
    )
    results = run_together(
        spark, {n: partial(fit.result, spark) for n, fit in fits.items()}
    )
    return list(results.values())


class _FitState:
    """Driver-side state of one model: its completed rounds and the tree being grown."""

    def __init__(self, settings: BoostSettings, totals: Row, sample: SimpleNamespace):
        self.settings = settings
        self.totals = totals
        self.sample = sample
        self.may_stop = settings.patience is not None and bool(totals.validation_weight)
        self.opening = min(
            OPENING_ROUNDS if self.may_stop else math.inf, settings.max_rounds
        )
        self.hashes = sample.hashes
        self.rounds: list[_RoundResult] = []
        self.tree = Tree(sample.cuts, settings.tree_depth)
        self.last_tree = None

    def draws(self, fit_id: int) -> list[Column]:
        """Build the columns that ``pack`` uses to subsample rows for this fit."""
        seed = self.settings.seed
        fraction = float(self.settings.subsample)
        if fraction == 1:
            return []
        bit_exprs = [
            f"int(rand({seed + round_no + 1}) < {fraction!r}D) * {bit}"
            for round_no, bit in zip(
                range(self.opening), cycle([1, 2, 4, 8, 16, 32, 64, -128])
            )
        ]
        byte_exprs = [
            " + ".join(bit_exprs[i : i + 8]) for i in range(0, len(bit_exprs), 8)
        ]
        # Only training rows consume random numbers.
        mask = F.array(
            *[F.expr(f"tinyint(if(is_train, {byte}, 0))") for byte in byte_exprs]
        )
        columns = [
            mask.alias(f"drawn_{fit_id}"),
            _position_hash(seed).alias(f"hash_{fit_id}"),
        ]
        return columns if self.opening < self.settings.max_rounds else columns[:1]

    def next_tree(self) -> SimpleNamespace:
        """Start a new tree and return the update step that ``advance`` applies to the blocks."""
        settings = self.settings
        sample = self.sample
        cuts = None
        if (
            settings.subsample < 1
            and self.opening <= len(self.rounds) + 1 < settings.max_rounds
        ):
            mask, self.hashes = draw(
                self.hashes, settings.subsample, sample.always_drawn
            )
            weights = sample.copies[mask]
            cuts = [
                compute_cut_points(column[mask], weights, weights.sum())
                for column in sample.values
            ]
        self.last_tree, self.tree = self.tree, Tree(
            cuts or self.tree.cuts, settings.tree_depth
        )
        increments = self.last_tree.means() * (
            settings.learning_rate if self.rounds else 1
        )
        return SimpleNamespace(
            splits=self.last_tree.splits,
            adds=increments,
            cuts=cuts,
            subsample=settings.subsample,
        )

    def end_round(self, train_sse: float, validation_sse: float) -> None:
        """Record the ensemble's mean squared errors as of the last completed tree."""
        weight = self.totals.validation_weight
        errors = (
            train_sse / self.totals.train_weight,
            weight and validation_sse / weight,
        )
        self.rounds.append(_RoundResult(self.last_tree, *errors))

    def extent(self) -> tuple[int, int]:
        """Return the number of rounds to keep and the number to run, given the errors so far."""
        max_rounds = self.settings.max_rounds
        if not self.may_stop:
            return max_rounds, max_rounds
        errors = [_rounded_rmse(step.validation_mse) for step in self.rounds]
        best_round, stop_round = find_early_stopping_rounds(
            errors, self.settings.patience
        )
        return best_round + 1, min(stop_round + 1, max_rounds)

    def result(self, spark: SparkSession) -> BoostedTrees:
        """Build the final model and its training metrics."""
        kept_rounds = self.rounds[: self.extent()[0]]
        gains = np.maximum(
            -np.diff([self.totals.variance, *(step.train_mse for step in kept_rounds)]),
            0,
        )
        explained = gains @ np.array([step.tree.importances() for step in kept_rounds])
        return BoostedTrees(
            as_one_model(
                spark, [step.tree for step in kept_rounds], self.settings.learning_rate
            ),
            explained.tolist(),
            [_rounded_rmse(step.train_mse) for step in self.rounds],
            [
                _rounded_rmse(step.validation_mse)
                for step in self.rounds
                if self.totals.validation_weight
            ],
        )


def _sample_cut_points(rows: DataFrame, totals: Row, seed: int) -> SimpleNamespace:
    """Collect a bounded sample of training rows and compute each feature's ``cuts`` from it."""
    spark = rows.sparkSession
    fraction = min(CUT_SAMPLE_ROWS / totals.train_rows, 1.0)
    df = rows.filter("is_train").select(
        "values", "copies", "always_drawn", _position_hash(seed)
    )
    if fraction < 1:
        # Sample the same rows as MLlib for this seed. ``DataFrame.sample`` would pick others.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    values, weights, always_drawn, hashes = map(np.array, zip(*df.collect()))
    cuts = [
        compute_cut_points(column, weights, fraction * totals.train_weight)
        for column in values.T
    ]
    return SimpleNamespace(
        values=values.T,
        copies=weights,
        always_drawn=always_drawn,
        hashes=hashes,
        cuts=cuts,
    )


def _build_blocks(
    rows: DataFrame, fits: Mapping[int, _FitState], row_count: int
) -> RDD:
    """Pack rows into blocks, sorted within each partition so that sums are reproducible."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(math.ceil(row_count * len(fits) / ROWS_PER_TASK), num_cores)
    )
    label = F.col("label").cast("float")
    rows = rows.select("values", label, "copies", "is_train", "always_drawn", "place")
    # Sampling for all fits in one projection would exceed the JVM method size limit in codegen.
    for fit_id, fit in fits.items():
        rows = rows.select("*", *fit.draws(fit_id))
    return (
        rows.mapInArrow(
            partial(pack, [fit.tree.cuts for fit in fits.values()]), "block binary"
        )
        .withColumns(
            {"part": F.spark_partition_id(), "order": F.monotonically_increasing_id()}
        )
        .repartitionById(num_partitions, "part")
        .sortWithinPartitions("order")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _run_boosting_rounds(
    blocks: RDD, fits: Mapping[int, _FitState], single_task: bool
) -> None:
    """Train the fits round by round. Each root-level job also returns the prior round's errors."""
    cached_rdds = []
    try:
        for round_no in count():
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            # Round 0 truncates the lineage, or every task would report the source query's metrics.
            if round_no % ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            job = (
                partial(_whole_trees, blocks)
                if single_task
                else _LevelJobs(blocks, fits).add
            )
            errors = _grow_trees(job, fits)
            if round_no:
                cached_rdds.pop(0).unpersist()
                for fit_id, fit in fits.items():
                    fit.end_round(*errors[fit_id])
            fits = {
                n: fit for n, fit in fits.items() if len(fit.rounds) < fit.extent()[1]
            }
            if not fits:
                return
            while growing_fits := {
                n: fit for n, fit in fits.items() if fit.tree.growing
            }:
                _grow_trees(job, growing_fits)
            blocks = blocks.map(
                partial(advance, {n: fit.next_tree() for n, fit in fits.items()})
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow_trees(
    job: Callable[[_TreeSpecs], list], fits: Mapping[int, _FitState]
) -> dict[int, list[float]]:
    """Add the levels found by ``job`` to each fit's tree; return the squared errors before it."""
    results = job(
        {n: (fit.tree, fit.settings.min_leaf_rows) for n, fit in fits.items()}
    )
    for fit_id, levels, _ in results:
        for level in levels:
            fits[fit_id].tree.add_level(*level)
    return {fit_id: errors for fit_id, _, errors in results}


def _whole_trees(blocks: RDD, shapes: _TreeSpecs) -> list[tuple]:
    """Find all tree levels in one job, for a single partition of at most ``ROWS_PER_TASK`` rows."""

    def grow_in_partition(partition: Iterable[SimpleNamespace]) -> Iterator[tuple]:
        _exclude_loaded_modules_from_gc()
        partition = list(partition)
        for fit_id, (tree, min_leaf_rows) in shapes.items():
            histograms, levels = [], []
            while not levels or tree.growing:
                histograms.append(
                    sum(compute_histogram(block, fit_id, tree) for block in partition)
                )
                levels.append(_find_next_level_splits(tree, min_leaf_rows, histograms))
                tree.add_level(*levels[-1])
            yield fit_id, levels, sum(
                block.fits[fit_id].errors for block in partition
            ).tolist()

    return blocks.mapPartitions(grow_in_partition).collect()


class _LevelJobs:
    """The per-level Spark jobs of one round. Each job reuses the histograms of earlier levels."""

    def __init__(self, blocks: RDD, fits: Mapping[int, _FitState]):
        self.blocks = blocks
        self.collected = []
        self.shuffled = []
        num_partitions = min(
            math.ceil(len(fits) / FITS_PER_TASK), blocks.getNumPartitions()
        )
        self.by_fit = num_partitions, list(fits).index
        first, *others = fits.values()
        self.bins_left = (
            0 if others else COLLECTED_BINS // (first.settings.max_rounds + 1)
        )

    def add(self, shapes: _TreeSpecs) -> list[tuple]:
        """Run the job that finds the splits for the next level of each tree."""
        parts = self.blocks.mapPartitionsWithIndex(
            partial(_compute_partial_aggregates, shapes)
        )
        num_bins = sum(tree.summed_bins for tree, _ in shapes.values())
        self.bins_left -= num_bins * self.blocks.getNumPartitions()
        if self.bins_left >= 0:
            compressed = parts.map(
                lambda part: zlib.compress(pickle.dumps(part), 1)
            ).collect()
            self.collected += _merge_partial_aggregates(
                pickle.loads(zlib.decompress(part)) for part in compressed
            )
            return list(_select_splits(shapes, self.collected))
        self.shuffled.append(parts.partitionBy(*self.by_fit))
        # A union of co-partitioned RDDs keeps their partitioner, so this does not shuffle again.
        all_levels = reduce(RDD.union, self.shuffled).partitionBy(*self.by_fit)
        return all_levels.mapPartitions(
            partial(_select_splits_in_task, shapes, self.collected)
        ).collect()


def _compute_partial_aggregates(
    shapes: _TreeSpecs, task: int, blocks: Iterable[SimpleNamespace]
) -> Iterator[tuple]:
    """Compute each fit's partial histogram and squared errors for one partition."""
    _exclude_loaded_modules_from_gc()
    histograms = dict.fromkeys(shapes, 0)
    errors = dict.fromkeys(shapes, 0)
    for block in blocks:
        for fit_id, (tree, _) in shapes.items():
            histograms[fit_id] += compute_histogram(block, fit_id, tree)
            errors[fit_id] += block.fits[fit_id].errors
    return (
        (n, (tree.first_open, task, histograms[n], errors[n]))
        for n, (tree, _) in shapes.items()
    )


def _merge_partial_aggregates(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Merge partial aggregates by fit and level, summing in task order for reproducibility."""
    by_level = {}
    for fit_id, (first_open, *part) in parts:
        by_level.setdefault((fit_id, first_open), []).append(part)
    for (fit_id, first_open), by_task in sorted(by_level.items()):
        _, histograms, errors = zip(*sorted(by_task))
        yield fit_id, (first_open, 0, sum(histograms), sum(errors))


def _select_splits(shapes: _TreeSpecs, parts: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each fit's next splits and squared errors from all levels' partial aggregates."""
    by_fit = {}
    for fit_id, (*_, histogram, errors) in _merge_partial_aggregates(
        part for part in parts if part[0] in shapes
    ):
        by_fit.setdefault(fit_id, []).append((histogram, errors))
    for fit_id, by_level in by_fit.items():
        histograms, errors = zip(*by_level)
        yield fit_id, [_find_next_level_splits(*shapes[fit_id], histograms)], errors[
            -1
        ].tolist()


def _select_splits_in_task(
    shapes: _TreeSpecs, *parts: Iterable[tuple]
) -> Iterator[tuple]:
    _exclude_loaded_modules_from_gc()
    return _select_splits(shapes, chain(*parts))


def _find_next_level_splits(
    tree: Tree, min_leaf_rows: int, histograms: Sequence[np.ndarray]
) -> tuple:
    return find_best_splits(
        tree.open_histogram(histograms), list(map(len, tree.cuts)), min_leaf_rows
    )


def _exclude_loaded_modules_from_gc() -> None:
    """Exclude loaded modules from the post-task GC, which takes longer than these short tasks."""
    if len(gc.get_objects(generation=2)) > 10_000:
        gc.collect()
        gc.freeze()


def _position_hash(seed: int) -> Column:
    return F.xxhash64("place", F.lit(seed))


def _rounded_rmse(mse: float) -> float:
    """Return the RMSE to nine significant digits, so float noise does not count as improvement."""
    return float(f"{math.sqrt(mse):.9g}")
