"""Well-known binary (ISO WKB) encoding of points, vectorised over Arrow batches.

Spark has no built-in that turns a double into its IEEE bytes, so this small step runs as a
pandas UDF: each batch of coordinates becomes one numpy byte matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.BinaryType())
def _point_wkb(x: pd.Series, y: pd.Series) -> pd.Series:
    n = len(x)
    buf = np.empty((n, 21), dtype=np.uint8)
    buf[:, 0] = 1  # little-endian byte order mark
    buf[:, 1:5] = np.frombuffer(np.uint32(1).astype("<u4").tobytes(), dtype=np.uint8)  # type 1: point
    buf[:, 5:13] = x.to_numpy(dtype="<f8").reshape(n, 1).view(np.uint8)
    buf[:, 13:21] = y.to_numpy(dtype="<f8").reshape(n, 1).view(np.uint8)
    out = pd.Series([bytes(row) for row in buf], dtype=object)
    out[x.isna().to_numpy() | y.isna().to_numpy()] = None
    return out


def point_wkb(x, y) -> Column:
    """ISO WKB (little-endian, type 1) of the point (x, y)."""
    from pyspark.sql import SparkSession
    from geoloom.session import ship_package
    ship_package(SparkSession.active())
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return _point_wkb(xc.cast("double"), yc.cast("double"))
