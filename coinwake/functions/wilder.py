"""Wilder's smoothing, from "New Concepts in Technical Trading Systems" (1978).

The moving average is seeded with the mean of the first ``periods`` values, then updated exponentially with a
smoothing factor of ``1 / periods``. No built-in window function expresses this recurrence.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns to smooth. DX comes last because it is derived from the smoothed ``up`` and ``down`` values.
SMOOTHED_COLUMNS = ("gain", "loss", "up", "down", "range", "dx")


def underflow_floor(periods: int) -> float:
    """Return the subnormal double at which the moving average stops decaying when all new inputs are zero."""
    level = periods * math.ulp(0.0)
    while (decayed := (periods - 1) * level / periods) < level:
        level = decayed
    return level


def add_levels(
    batches: Iterator[pa.RecordBatch], periods: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``moves`` struct of sorted rows with the moving averages before and after each row.

    ``changes`` is the 1-based index of the move within its series; 0 resets the averages to that row's ``moves``.
    During warm-up, before an average has ``periods`` values, its level is their running sum. A later row with
    ``step`` > 1 summarizes that many bars, and its ``moves`` are the averages over those bars when seeded with 0.
    """
    smoothed = dict.fromkeys(SMOOTHED_COLUMNS, np.zeros(1))
    for batch in batches:
        change_counts = batch["changes"].to_numpy()
        steps = np.where(change_counts > 0, batch["step"].to_numpy(), 1)
        moves = {
            name: batch["moves"].field(name).to_numpy() for name in SMOOTHED_COLUMNS
        }
        for name in SMOOTHED_COLUMNS[:-1]:
            smoothed[name] = _path(
                smoothed[name][-1].item(), moves[name], change_counts, steps, periods
            )

        up = smoothed["up"][1:]
        down = smoothed["down"][1:]
        dx_counts = change_counts - periods + 1
        with np.errstate(all="ignore"):
            dx = np.where(up + down == 0, 0, 100 * abs(up - down) / (up + down))
        dx = np.where((dx_counts > 0) & (steps == 1), dx, moves["dx"])
        smoothed["dx"] = _path(smoothed["dx"][-1].item(), dx, dx_counts, steps, periods)

        levels = pa.StructArray.from_arrays(list(smoothed.values()), SMOOTHED_COLUMNS)
        yield batch.drop_columns("moves").append_column(
            "before", levels[:-1]
        ).append_column("levels", levels[1:])


def _path(
    level: float,
    values: np.ndarray,
    counts: np.ndarray,
    steps: np.ndarray,
    periods: int,
) -> np.ndarray:
    levels = [level]
    min_level = underflow_floor(periods)
    for value, count, step in zip(
        values.tolist(), counts.tolist(), steps.tolist(), strict=True
    ):
        if step > 1:
            # Apply the decay in two halves: the full factor can underflow even when the decayed level would not.
            half_decay = (1 - 1 / periods) ** (step / 2)
            level = max(level * half_decay * half_decay + value, min(level, min_level))
        elif count > periods:
            level = ((periods - 1) * level + value) / periods
        elif count == periods:
            level = (level + value) / periods
        else:
            level = level + value if count > 0 else value
        levels.append(level)
    return np.array(levels)
