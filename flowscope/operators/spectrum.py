"""Strongest frequency of a sparse 0/1 signal, as a vectorised pandas UDF.

This is the one place where Python runs per row: an FFT has no built-in
Spark expression.  Positions arrive as Arrow arrays (at most ``max_points``
each) and are densified one trace at a time.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDF itself, so executors need no
# installed copy of the package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Two powers are equal when they differ by less than this relative amount.
POWER_TOLERANCE = 1e-9


def peak_frequency(positions, n_points: int, step_ms: float) -> float:
    """Frequency in Hz of the strongest non-zero DFT bin of the signal.

    The signal has ``n_points`` samples ``step_ms`` apart, 1 at
    ``positions`` and 0 elsewhere.  Its mean is subtracted, it is padded
    with zeros to the next power of two ``N``, and the lowest bin
    ``k = 1 .. N/2`` whose power is within ``POWER_TOLERANCE`` of the
    largest gives ``1000 k / (N step_ms)``.
    """
    length = int(n_points)
    if length < 2 or step_ms is None or step_ms <= 0:
        return 0.0
    size = 1 << (length - 1).bit_length()
    signal = np.zeros(size)
    pos = np.asarray(positions, dtype=np.int64)
    signal[pos] = 1.0
    signal[:length] -= len(pos) / length
    power = np.abs(np.fft.rfft(signal)[1:size // 2 + 1]) ** 2
    top = power.max()
    k = int(np.argmax(power >= top - POWER_TOLERANCE * top)) + 1
    return 1000.0 * k / (size * step_ms)


@pandas_udf(DoubleType())
def strongest_frequency(positions: pd.Series, n_points: pd.Series,
                        step_ms: pd.Series) -> pd.Series:
    """Vectorised ``peak_frequency`` over a batch of traces (null in, null out)."""
    out = np.full(len(positions), np.nan)
    for i, (pos, length, step) in enumerate(zip(positions, n_points, step_ms)):
        if pos is None or length is None or step is None or pd.isna(length):
            continue
        out[i] = peak_frequency(pos, length, step)
    return pd.Series(out)
