"""Sign codes of vectors."""

import pytest
from pyspark.sql import functions as F

from geoloom.llm.hamming import sign_code


def test_every_component_has_its_bit(spark):
    rows = [([1.0, -1.0, 0.0, 2.0],), ([-1.0] * 63 + [1.0],), ([],), (None,)]
    got = [r.c for r in spark.createDataFrame(rows, "v array<double>").select(sign_code(F.col("v")).alias("c")).collect()]
    assert got == [0b1001, -2 ** 63, 0, None]


def test_longer_vectors_are_refused(spark):
    with pytest.raises(Exception, match="at most 64"):
        spark.createDataFrame([([1.0] * 65,)], "v array<double>").select(sign_code(F.col("v"))).collect()
