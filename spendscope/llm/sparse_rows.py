"""Sparse integer matrices stored by rows, with the row-by-row product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendscope.llm.segments import spread


@dataclass
class SparseRows:
    """Row ``i`` holds ``values[starts[i]:starts[i + 1]]`` in the ascending
    ``columns`` of the same places; all other cells are 0."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> SparseRows:
        """Builds a matrix from cells in any order; values of the same cell add up."""
        keys = rows * width + columns
        if len(keys) > 1 and not (keys[1:] > keys[:-1]).all():
            order = np.argsort(keys, kind="stable")
            keys, values = keys[order], values[order]
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, values = keys[heads], np.add.reduceat(values, heads)
        rows, columns = np.divmod(keys, width)
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, values, width)

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> SparseRows:
        return SparseRows.of(self.columns, self.rows(), self.values, self.width, self.height)

    def times(self, other: SparseRows) -> SparseRows:
        """The product. Each row is the sum of the other matrix's rows that its
        columns name, weighted by its values."""
        counts = np.diff(other.starts)[self.columns]
        at = spread(other.starts[self.columns], counts)
        values = np.repeat(self.values, counts) * other.values[at]
        return SparseRows.of(np.repeat(self.rows(), counts), other.columns[at], values, self.height, other.width)

    def times_vector(self, vector: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(self.values * vector[self.columns])])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]
