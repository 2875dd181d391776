"""The items that share most owners with each item, by exact counts.

Pairs of items grow with the square of what an owner holds, far too many to shuffle. So only the
holdings are dealt out: items fall into groups, and each task gets what all owners hold of two groups, counts
how many owners each item of the first shares with each of the second, and passes on the best few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Holdings of one group of items, which bound the memory of a task.
HOLDINGS_AT_ONCE = 16_000_000
_DEALT = "tile int, left array<int>, left_sizes array<int>, right array<int>, right_sizes array<int>"


def _dealt(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each two groups of items, what a batch of owners holds of them, owner after owner, and how many items each has."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, owner = batch["items"].flatten().to_numpy(), pc.list_parent_indices(batch["items"]).to_numpy()
            parts = []
            for group in range(groups):
                here = items % groups == group
                parts.append([pa.array([x], pa.list_(pa.int32())) for x in
                              (items[here], np.bincount(owner[here], minlength=len(batch)).astype(np.int32))])
            for tile in range(groups * groups):
                columns = [pa.array([tile], pa.int32()), *parts[tile // groups], *parts[tile % groups]]
                yield pa.RecordBatch.from_arrays(columns, names=["tile", "left", "left_sizes", "right", "right_sizes"])
    return deal


def _first(shared: np.ndarray, either: np.ndarray, most: int) -> np.ndarray:
    """The places of the ``most`` largest fractions, of equal ones those with more shared owners, then the first."""
    overlap = shared / either
    near = np.arange(len(overlap))
    if len(near) > most:
        near = np.flatnonzero(overlap >= np.partition(overlap, -most)[-most])
    # two times nine digits of the quotient tell any two fractions of fewer than a billion owners apart
    digits, rest = np.divmod(shared[near] * 1_000_000_000, either[near])
    return near[np.lexsort((near, -shared[near], -(rest * 1_000_000_000 // either[near]), -digits))[:most]]


def _counted(groups: int, min_shared: int, most: int) -> Callable[[pa.Table], pa.Table]:
    def count(tile: pa.Table) -> pa.Table:
        left, left_sizes, right, right_sizes = (pc.list_flatten(tile[c]).to_numpy().astype(np.int64) for c in tile.column_names[1:])
        first, second = divmod(tile["tile"][0].as_py(), groups)
        ends = np.cumsum(right_sizes)
        begins, right = ends - right_sizes, right // groups
        owners_of_right = np.bincount(right)
        # the largest owners hold most of what there is to count: one bit for each, and all 64 are counted at once
        largest = np.argsort(right_sizes)[-64:]
        bits, bits_of_right = np.zeros(len(right_sizes), np.uint64), np.zeros(len(owners_of_right), np.uint64)
        bits[largest] = np.uint64(1) << np.arange(len(largest), dtype=np.uint64)
        for owner in largest:
            bits_of_right[right[begins[owner]:ends[owner]]] |= bits[owner]
        ends[largest] = begins[largest]
        order = np.argsort(left, kind="stable")
        owners = np.repeat(np.arange(len(left_sizes)), left_sizes)[order]
        items, starts = np.unique(left[order], return_index=True)
        found = []
        for item, own in zip(items.tolist(), np.split(owners, starts[1:]), strict=True):
            held = [right[a:b] for a, b in zip(begins[own].tolist(), ends[own].tolist(), strict=True)]
            shared = np.bincount(np.concatenate(held), minlength=len(bits_of_right))
            shared += np.bitwise_count(bits_of_right & np.bitwise_or.reduce(bits[own]))
            if first == second:  # an item is no companion of its own
                shared[item // groups] = 0
            others = np.flatnonzero(shared >= min_shared)
            if len(others):
                shared = shared[others]
                either = len(own) + owners_of_right[others] - shared
                best = _first(shared, either, most)
                found.append(np.stack([np.full(len(best), item), others[best] * groups + second, shared[best], either[best]]))
        columns = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
        return pa.table(list(columns), names=["item", "other", "shared", "either"])
    return count


def closest_companions(holdings: DataFrame, n_holdings: int, min_shared: int, most: int) -> DataFrame:
    """(item, other, shared, either): candidates for the ``most`` others that share the largest part of an item's owners.

    ``holdings`` has one row per owner, with its distinct ``items`` (array<int>), numbered from 0 without large gaps;
    ``n_holdings`` is their number over all owners. ``shared`` owners hold both items, ``either`` at least one. Others with
    fewer than ``min_shared`` don't count. An item gets its best few from each group of others, so the best of all are among them.
    """
    # several tasks for each core even out their different loads
    groups = max(ceil(sqrt(4 * holdings.sparkSession.sparkContext.defaultParallelism)), ceil(n_holdings / HOLDINGS_AT_ONCE))
    dealt = holdings.select("items").mapInArrow(_dealt(groups), _DEALT)
    return dealt.groupBy("tile").applyInArrow(_counted(groups, min_shared, most), "item long, other long, shared long, either long")
