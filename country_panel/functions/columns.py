"""Column expressions used across jobs; all run inside Spark's generated code."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def col_or_null(columns: list[str] | tuple[str, ...], name: str, dtype: str = "double") -> Column:
    """The named column when the input has it, else a typed NULL."""
    return F.col(name) if name in columns else F.lit(None).cast(dtype)


def age_band(agefrom: str = "agefrom", ageto: str = "ageto") -> Column:
    """``<agefrom>_<ageto>`` as decimal integers, NULL when either bound is NULL."""
    return F.concat(
        F.col(agefrom).cast("bigint").cast("string"), F.lit("_"), F.col(ageto).cast("bigint").cast("string")
    )


def scaled_population(pop: str = "pop") -> Column:
    """Head count in thousands, truncated toward zero, then times 1000."""
    return F.col(pop).cast("bigint") * F.lit(1000)


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def sum_present(cols: list[Column]) -> Column:
    """Row-wise sum of the non-NULL values; NULL when every value is NULL."""
    if not cols:
        return F.lit(None).cast("double")
    total = reduce(add, [F.coalesce(c, F.lit(0.0)) for c in cols])
    return F.when(F.coalesce(*cols).isNotNull(), total)


def sum_with_zero(cols: list[Column]) -> Column:
    """Row-wise sum where a NULL counts as 0."""
    if not cols:
        return F.lit(0.0)
    return reduce(add, [F.coalesce(c, F.lit(0)) for c in cols])


def all_not_null(names: list[str]) -> Column:
    """True when every named column is non-NULL (NaN counts as a value)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation aggregate over pairs where both values are non-NULL.

    NULL with fewer than two pairs or zero variance on either side; a NaN among
    the pairs gives NaN.  Built on the centred ``regr_*`` moments, which stay
    stable for large values and never divide by zero.
    """
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when(
        (F.regr_count(y, x) >= 2) & (sxx != 0) & (syy != 0), sxy / F.sqrt(sxx * syy)
    )


_SPACES = re.compile(r"\s+")


def normalize_name_text(name: str | None) -> str | None:
    """NFC composition, trimmed, white-space runs collapsed to one space, lower-cased."""
    if name is None:
        return None
    composed = unicodedata.normalize("NFC", name)
    return _SPACES.sub(" ", composed).strip().lower()


@pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Vectorized :func:`normalize_name_text` (Spark has no Unicode normalization built-in)."""
    return names.map(normalize_name_text)
