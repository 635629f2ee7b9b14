"""CRC-32 of a long text from the checksums of its parts, so that no task has to hold the text.

A checksum is a polynomial over single bits. Bytes that follow a part multiply its checksum by a power
of x, and the checksum of the whole is the exclusive or of all parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The CRC-32 polynomial of gzip and zip, lowest power first (x^32 left out).
POLYNOMIAL = 0xEDB88320
ONE = 1 << 31


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a`` times ``b``, modulo the polynomial."""
    total = np.zeros_like(a)
    for bit in range(31, -1, -1):
        total ^= np.where(a >> np.uint64(bit) & np.uint64(1), b, np.uint64(0))
        b = b >> np.uint64(1) ^ (b & np.uint64(1)) * np.uint64(POLYNOMIAL)
    return total


def followed_by(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What parts with checksums ``crc`` and ``n`` bytes after them add to the checksum of the whole."""
    crc, n = crc.astype(np.uint64), n.astype(np.uint64)
    power = np.full(1, ONE >> 8, np.uint64)
    while n.any():
        odd = (n & np.uint64(1)).astype(bool)
        crc[odd] = _product(crc[odd], np.broadcast_to(power, odd.sum()))
        power, n = _product(power, power), n >> np.uint64(1)
    return crc.astype(np.int64)


@F.pandas_udf(T.LongType())
def crc_followed_by(crc: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(followed_by(crc.to_numpy(), n.to_numpy()))
