"""Checksums of token ids, taken over little-endian unsigned 32-bit integers."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _little_endian(ids) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


@F.pandas_udf(T.StringType())
def ids_sha256(ids: pd.Series) -> pd.Series:
    """SHA-256 of an array of ids, in lower-case hex."""
    return ids.map(lambda x: hashlib.sha256(_little_endian(x)).hexdigest())


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of an array of ids."""
    return ids.map(lambda x: zlib.crc32(_little_endian(x)))
