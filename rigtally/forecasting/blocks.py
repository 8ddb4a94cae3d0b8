"""Pack training rows into blocks of NumPy arrays and run executor-side boosting steps on them.

A block holds ``label``, ``copies`` (row weights) and ``is_train`` arrays, plus the state of each
model in ``fits``: the features as one-byte ``bins``, the running ``prediction`` and its squared
``errors``, and ``drawn``, the subsample masks for upcoming rounds, packed at one bit per row.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from rigtally.forecasting.trees import Tree

Splits = Sequence[tuple[int, int, int]]

# Arrow batches default to 10,000 rows, so a block's arrays fit in the CPU cache.
BATCHES_PER_BLOCK = 5

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def pack(
    cuts: Sequence[Sequence[np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack Arrow batches into pickled blocks, binning the features at each fit's cut points.

    Fit ``n`` may have a ``drawn_n`` column, a byte array with one subsample bit per presampled
    round, and a ``hash_n`` column used to subsample later rounds.
    """
    batches = filter(len, batches)
    while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(block_batches)
        arrays = {
            name: _to_numpy(table[name].combine_chunks()) for name in table.column_names
        }
        values = np.ascontiguousarray(arrays["values"].T)
        if not (np.isfinite(values).all() and np.isfinite(arrays["label"]).all()):
            raise ValueError(
                "The features and the target of a model must be finite numbers"
            )
        unique_cuts = {id(fit_cuts): fit_cuts for fit_cuts in cuts}
        bins = {
            key: _bin_values(values, fit_cuts) for key, fit_cuts in unique_cuts.items()
        }
        fits = {
            fit_id: SimpleNamespace(
                bins=bins[id(fit_cuts)],
                prediction=0.0,
                errors=np.zeros(2),
                drawn=(
                    _pack_round_masks(arrays[f"drawn_{fit_id}"])
                    if f"drawn_{fit_id}" in arrays
                    else ()
                ),
                hashes=arrays.get(f"hash_{fit_id}"),
            )
            for fit_id, fit_cuts in enumerate(cuts)
        }
        needs_rebinning = any(fit.hashes is not None for fit in fits.values())
        block = SimpleNamespace(
            label=arrays["label"],
            copies=arrays["copies"] if (arrays["copies"] != 1).any() else None,
            is_train=arrays["is_train"],
            always_drawn=np.flatnonzero(arrays["always_drawn"]),
            values=values if needs_rebinning else None,
            fits=fits,
        )
        yield pa.record_batch([pa.array([pickle.dumps(block)], pa.binary())], ["block"])


def advance(
    steps: Mapping[int, SimpleNamespace], block: SimpleNamespace
) -> SimpleNamespace:
    """Return the block with one more tree applied to each fit in ``steps``, dropping other fits.

    A step holds the tree's ``splits`` and ``adds``, the prediction increment per node. If it also
    has new ``cuts``, the next round's ``subsample`` is drawn by hash and the features are rebinned.
    """
    fits = {}
    for fit_id, step in steps.items():
        fit = fits[fit_id] = SimpleNamespace(**vars(block.fits[fit_id]))
        fit.prediction = fit.prediction + step.adds.take(
            _assign_nodes(fit.bins, step.splits)
        )
        squared_errors = np.square(block.label - fit.prediction)
        if block.copies is not None:
            squared_errors *= block.copies
        fit.errors = np.bincount(~block.is_train, squared_errors, 2)
        fit.drawn = fit.drawn[1:]
        if step.cuts is not None:
            mask, fit.hashes = draw(fit.hashes, step.subsample, block.always_drawn)
            fit.drawn, fit.bins = [np.packbits(mask)], _bin_values(
                block.values, step.cuts
            )
    return SimpleNamespace(**vars(block) | {"fits": fits})


def compute_histogram(block: SimpleNamespace, fit_id: int, tree: Tree) -> np.ndarray:
    """Aggregate a fit's current subsample by open node, feature and bin; inferred nodes get 0."""
    fit = block.fits[fit_id]
    splits = tree.splits
    first_open = tree.first_open
    num_bins = max(map(len, tree.cuts)) + 1
    nodes = _assign_nodes(fit.bins, splits)
    mask = block.is_train & (nodes >= first_open)
    for node in tree.inferred:
        if node >= first_open:
            mask &= nodes != node
    if len(fit.drawn):
        mask &= np.unpackbits(fit.drawn[0], count=len(nodes)).view(bool)
    row_indices = np.flatnonzero(mask)
    residuals = np.subtract(block.label, fit.prediction, dtype=np.float64).take(
        row_indices
    )
    weights = None if block.copies is None else block.copies.take(row_indices)
    weighted_residuals = residuals if weights is None else weights * residuals
    squared_errors = weighted_residuals * residuals
    node_offsets = (nodes.take(row_indices) - first_open).astype(np.intp) * num_bins

    num_open_nodes = 2 * len(splits) + 1 - first_open
    size = num_open_nodes * num_bins
    histogram = np.empty((len(fit.bins), 4, size))
    for stats, bins in zip(histogram, fit.bins):
        bin_indices = node_offsets + bins.take(row_indices)
        stats[3] = np.bincount(bin_indices, minlength=size)
        stats[0] = (
            stats[3] if weights is None else np.bincount(bin_indices, weights, size)
        )
        stats[1] = np.bincount(bin_indices, weighted_residuals, size)
        stats[2] = np.bincount(bin_indices, squared_errors, size)
    return histogram.reshape(-1, 4, num_open_nodes, num_bins).transpose(1, 2, 0, 3)


def draw(
    hashes: np.ndarray, fraction: float, always_drawn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash-based subsample mask and Spark's ``xxhash64`` of each hash for the next one."""
    hashes = hashes.view(np.uint64)
    mask = (hashes >> 11) / 2.0**53 < fraction
    mask[always_drawn] = True
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    mixed = hashes * p2
    mixed = (mixed << 31 | mixed >> 33) * p1 ^ (p5 + 42 + hashes.itemsize)
    mixed = (mixed << 27 | mixed >> 37) * p1 + p4
    mixed = (mixed ^ mixed >> 33) * p2
    mixed = (mixed ^ mixed >> 29) * p3
    return mask, mixed ^ mixed >> 32


def _assign_nodes(bins: np.ndarray, splits: Splits) -> np.ndarray:
    """Return each row's leaf node. Byte arithmetic is much faster here than indexing."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for k, (node, feature, last_bin) in enumerate(splits):
        child_offset = (bins[feature] > last_bin).view(np.uint8) + nodes.dtype.type(
            2 * k + 1 - node
        )
        nodes += (nodes == node).view(np.uint8) * child_offset
    return nodes


def _bin_values(values: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Bin float32 values. Rounding the cut points down to float32 preserves every comparison."""
    bins = np.zeros(values.shape, np.uint8)
    for feature_bins, column, cut_points in zip(bins, values, cuts):
        rounded = cut_points.astype(np.float32)
        for threshold in np.where(
            rounded > cut_points, np.nextafter(rounded, -np.inf), rounded
        ):
            feature_bins += (column > threshold).view(np.uint8)
    return bins


def _pack_round_masks(row_masks: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(row_masks.T).view(np.uint8)
    return np.array(
        [np.packbits(column & (1 << bit)) for column in columns for bit in range(8)]
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return _to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)
