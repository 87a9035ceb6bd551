"""Species label normalisation.

Labels arrive with case, padding, '_' versus space and composed versus
decomposed accents varying. The normal form is Unicode NFC, surrounding white space
removed, lower case and each inner space replaced by '_'. Spark has no
Unicode normalisation function, so NFC runs in an Arrow-batched pandas UDF
that normalises each distinct value of a batch once; the remaining steps are
built-in expressions. Jobs that group by species call it after a first
aggregation by the raw label, so only a few rows cross into Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trapscore.functions.columns import col, strip


def _nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC of each string; nulls stay null."""
    uniques = values.dropna().unique()
    mapping = {v: unicodedata.normalize("NFC", v) for v in uniques}
    return values.map(mapping)


# Declared non-deterministic only so that the optimizer never copies the call into a
# pushed-down filter: the Python step then runs once per row, not once per reference.
nfc = F.pandas_udf(_nfc, StringType()).asNondeterministic()


def species_norm(c: str | Column = "label") -> Column:
    """NFC, trimmed, lower-cased, inner spaces to '_'."""
    return F.regexp_replace(F.lower(strip(nfc(col(c)))), " ", "_")
