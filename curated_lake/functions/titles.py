"""Title normalisation as an Arrow-batched pandas UDF.

The module is pickled by value, so Python workers need only the standard library and
pandas, not this package, to run it.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise(text: str) -> str:
    """NFC form, case-folded, white space runs collapsed to one space and ends stripped."""
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


@F.pandas_udf(T.StringType())
def normalised_title(titles: pd.Series) -> pd.Series:
    return titles.map(normalise, na_action="ignore")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
