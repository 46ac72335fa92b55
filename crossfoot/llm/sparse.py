"""Sparse feature matrices for scoring with linear text models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crossfoot.llm.batches import segment_sums


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row (CSR) matrix. Values default to 1; duplicate entries are summed."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector."""
        terms = weights.take(self.columns)
        return segment_sums(
            terms if self.values is None else terms * self.values, self.bounds
        )
