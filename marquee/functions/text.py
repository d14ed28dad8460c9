"""Title normalisation for matching: Unicode NFKC, full case folding, trimmed
and with white-space runs collapsed to one space.

Spark has no built-in Unicode normalisation, so the per-value work is a small
Python helper run as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalise_text(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@pandas_udf(StringType())
def normalise_udf(texts: pd.Series) -> pd.Series:
    return texts.map(normalise_text, na_action="ignore")
