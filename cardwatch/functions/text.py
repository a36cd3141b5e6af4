"""Text normalisation helpers that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column) -> Column:
    """Unicode NFC form of a string column (Arrow-batched; NULL stays NULL)."""
    return _nfc(col)


def canonical_merchant(col: Column) -> Column:
    """Merchant slug compared case-, space- and Unicode-form-insensitively."""
    return F.lower(F.regexp_replace(nfc(col), r"^\s+|\s+$", ""))
