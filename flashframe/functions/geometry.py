"""Point geometries in EPSG:4326 as (x, y, srid) and WKT text."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WGS84_SRID = 4326


def _plain_shortest(values: pd.Series) -> pd.Series:
    # Shortest digits that read back to the same double, in positional notation.
    return values.map(
        lambda v: None if v is None or np.isnan(v) else np.format_float_positional(v, unique=True, trim="0")
    )


@F.pandas_udf(T.StringType())
def plain_number(values: pd.Series) -> pd.Series:
    """Plain decimal text of a double, no exponent, shortest round trip, whole numbers end ``.0``."""
    return _plain_shortest(values)


def point_wkt(x, y) -> Column:
    """``POINT (x y)`` with each number in shortest round-trip plain decimal form."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.concat(F.lit("POINT ("), plain_number(xc), F.lit(" "), plain_number(yc), F.lit(")"))


def point_struct(x, y) -> Column:
    """``struct<x double, y double, srid int>`` for a lon/lat pair."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.struct(xc.alias("x"), yc.alias("y"), F.lit(WGS84_SRID).alias("srid"))
