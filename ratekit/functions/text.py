"""Text helpers that Spark has no built-in for.

Unicode NFC normalization and full case folding are not Spark SQL functions,
so ``normalized_name`` is an Arrow-batched pandas UDF: it runs once per batch
of names inside the executors, never row at a time.

``two_decimals`` renders a double with two decimals rounded from the exact
binary value, halves to even.  Spark's own formatting first turns a double
into its shortest decimal string (2.675 becomes "2.675" although the stored
double is 2.67499...), so the rounding would go the wrong way on such values;
Python's float formatting rounds the exact value, so it is used per batch.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratekit.functions.columns import col_


# Ship this module's UDF bodies to executors by value, so Python workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name_text(s: str | None) -> str | None:
    """Python form of the name key, for small driver-side uses and tests."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


@F.pandas_udf(StringType())
def _normalized_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalized_name(c: str | Column) -> Column:
    """Name key: trimmed, inner white space collapsed, NFC-normalized and case-folded; NULL stays NULL."""
    return _normalized_name_udf(col_(c))


def _format_two(v: float | None) -> str | None:
    if v is None or pd.isna(v):
        return None
    return f"{v:.2f}"


@F.pandas_udf(StringType())
def _two_decimals_udf(values: pd.Series) -> pd.Series:
    return values.map(_format_two, na_action="ignore").astype(object)


def two_decimals(x: str | Column) -> Column:
    """A double as text with exactly two decimals (3.125 -> '3.12', 125.0 -> '125.00'); NULL stays NULL."""
    return _two_decimals_udf(col_(x).cast("double"))


def _casefold_strip_one(s: str | None) -> str | None:
    return None if s is None else s.strip().casefold()


@F.pandas_udf(StringType())
def _casefold_strip_udf(values: pd.Series) -> pd.Series:
    return values.map(_casefold_strip_one, na_action="ignore")


def casefold_strip(c: str | Column) -> Column:
    """Label key: surrounding white space removed and case-folded; NULL stays NULL."""
    return _casefold_strip_udf(col_(c))
