"""Batch small rows into one row of arrays per destination to reduce shuffle overhead.

A task that emits one row per distinct word or n-gram would be dominated by per-row shuffle costs.
With bundling, Spark shuffles only a few rows and Arrow processes their contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bundle_rows(table: pa.Table, key_col: str, **constants: int) -> pa.Table:
    """Group by ``key_col``, collect other columns into lists and add ``constants`` as columns."""
    keys = table[key_col].to_numpy()
    sort_indices = np.argsort(keys)
    group_starts = np.flatnonzero(
        np.diff(keys[sort_indices], prepend=keys[sort_indices[:1]] - 1)
    )
    offsets = np.append(group_starts, len(keys)).astype(np.int32)
    sorted_table = table.drop_columns(key_col).take(sort_indices)
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, sorted_table[name].combine_chunks())
        for name in sorted_table.column_names
    }
    constant_cols = {
        name: np.full(len(group_starts), value) for name, value in constants.items()
    }
    return pa.table(
        {key_col: keys[sort_indices[group_starts]]} | list_cols | constant_cols
    )


def explode_bundles(bundles: pa.Table) -> pa.Table:
    """Explode the list columns into one row per element, repeating the other columns."""
    list_cols = [field.name for field in bundles.schema if pa.types.is_list(field.type)]
    parent_indices = pc.list_parent_indices(bundles[list_cols[0]])
    return pa.table(
        {
            name: (
                pc.list_flatten(bundles[name])
                if name in list_cols
                else bundles[name].take(parent_indices)
            )
            for name in bundles.column_names
        }
    )
