"""Groups of sorted rows as they stream through a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd


def sorted_groups(batches: Iterator[pd.DataFrame], columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Rows with equal integer ``columns``, from batches sorted by them; one group at a time.

    Unlike a grouped function call, this costs next to nothing for groups of a few rows.
    """
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if batch.empty:
            continue
        marks = batch[list(columns)].to_numpy(np.int64)
        starts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        if held and tuple(marks[0]) != last:
            yield pd.concat(held, ignore_index=True)
            held = []
        for a, b in zip(starts, starts[1:]):
            if b < len(batch):
                yield pd.concat([*held, batch.iloc[a:b]], ignore_index=True) if held else batch.iloc[a:b]
                held = []
            else:
                held.append(batch.iloc[a:b])
        last = tuple(marks[-1])
    if held:
        yield pd.concat(held, ignore_index=True)


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Batches sorted by a column, cut so that each holds all rows of its groups."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(batch):
            values = batch[column].to_numpy()
            last = int(np.argmax(values == values[-1]))
            if last:
                yield batch.iloc[:last]
            held = batch.iloc[last:]
    if held is not None:
        yield held
