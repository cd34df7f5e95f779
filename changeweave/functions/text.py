"""Text normalization helpers."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to Python workers by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_name(s: str | None) -> str | None:
    """NFC, outer white space removed, inner runs collapsed, Unicode upper case.

    Spellings that differ only in case, accent encoding (composed or
    decomposed) or spacing map to the same text; empty results become null.
    """
    if s is None:
        return None
    t = unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", s).split()).upper())
    return t or None


@F.pandas_udf(T.StringType())
def canonical_name_col(s: pd.Series) -> pd.Series:
    """Column form of ``canonical_name`` (Arrow-batched). Spark has no NFC
    function, so this one step runs in Python."""
    return s.map(canonical_name, na_action="ignore")
