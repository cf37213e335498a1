"""Text normalisation that Spark's built-in functions cannot express.

Unicode NFC normalisation has no JVM-side Spark function, so it runs as an
Arrow-batched pandas UDF; whitespace handling and lower-casing stay built-in.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (composed accents); null stays null."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def normalize_name(c: Column | str) -> Column:
    """NFC, trimmed, inner white-space runs collapsed to one space, lower case."""
    col = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(nfc(col), r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
