"""A size-bounded Bloom filter for dropping hashes that cannot match before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 2**22
CELLS_PER_HASH = 4
BIT_SHIFTS = (0, 6, 12)
CELL_SHIFT = 18


@dataclass(frozen=True)
class Sieve:
    """Blocked Bloom filter that sets three bits per hash in a single 64-bit cell.

    Size is capped at 32 MiB. Overfilling the filter only increases the false positive rate.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Sieve":
        """Build a Bloom filter from a column of 64-bit hashes."""
        num_cells = min(CELLS_PER_HASH * df.count() + 1, MAX_CELLS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        cell_masks = (
            df.groupBy(
                F.pmod(F.shiftright(column, CELL_SHIFT), F.lit(num_cells)).alias("cell")
            )
            .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [np.int64(1) << (hashes >> shift & 63) for shift in BIT_SHIFTS]
        )
        return self.cells[(hashes >> CELL_SHIFT) % len(self.cells)] & masks == masks
