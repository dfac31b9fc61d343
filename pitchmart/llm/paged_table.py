"""Compressed storage for transition tables that are too large to store densely but have near-identical rows."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PagedTable:
    """Two-level lookup table whose rows reference deduplicated pages. Each lookup costs two array reads."""

    page_numbers: np.ndarray
    cells: np.ndarray
    pages_per_row: int
    page_bits: int

    def get(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        pages = self.page_numbers.take(
            rows * self.pages_per_row + (columns >> self.page_bits)
        )
        return self.cells.take(
            (pages << self.page_bits) | (columns & (2**self.page_bits - 1))
        )


class PagedTableBuilder:
    """Builds a `PagedTable` by copying existing rows and modifying their pages copy-on-write."""

    def __init__(
        self, num_rows: int, num_columns: int, initial: np.generic, page_bits: int
    ):
        self.page_bits = page_bits
        self.page_size = 2**page_bits
        self.page_numbers = np.zeros(
            (num_rows, -(-num_columns // self.page_size)), np.int32
        )
        self.dtype = initial.dtype
        self.pages = [initial.tobytes() * self.page_size]
        self.number_of = {self.pages[0]: 0}

    def get(self, row: int, column: int) -> int:
        page_idx, offset = divmod(column, self.page_size)
        return int(
            np.frombuffer(self.pages[self.page_numbers[row, page_idx]], self.dtype)[
                offset
            ]
        )

    def copy_row(self, source: int, target: int) -> None:
        self.page_numbers[target] = self.page_numbers[source]

    def fill(self, row: int, start: int, stop: int, value: int) -> None:
        """Set columns `start` (inclusive) to `stop` (exclusive) of `row` to `value`."""
        cell = self.dtype.type(value).tobytes()
        for page_idx in range(
            start // self.page_size, (stop - 1) // self.page_size + 1
        ):
            fill_start = max(start - page_idx * self.page_size, 0)
            fill_stop = min(stop - page_idx * self.page_size, self.page_size)
            old_page = self.pages[self.page_numbers[row, page_idx]]
            new_page = (
                old_page[: fill_start * len(cell)]
                + cell * (fill_stop - fill_start)
                + old_page[fill_stop * len(cell) :]
            )
            page_number = self.number_of.setdefault(new_page, len(self.pages))
            if page_number == len(self.pages):
                self.pages.append(new_page)
            self.page_numbers[row, page_idx] = page_number

    def build(self, rows: np.ndarray | slice = slice(None)) -> PagedTable:
        """Build a table from the selected rows, dropping unreferenced pages."""
        page_numbers = self.page_numbers[rows]
        is_used = np.zeros(len(self.pages), bool)
        is_used[page_numbers] = True
        renumbered = np.cumsum(is_used, dtype=np.int32) - 1
        cells = np.frombuffer(
            b"".join(
                self.pages[page_number] for page_number in np.flatnonzero(is_used)
            ),
            self.dtype,
        )
        return PagedTable(
            renumbered[page_numbers].ravel(),
            cells,
            page_numbers.shape[1],
            self.page_bits,
        )
