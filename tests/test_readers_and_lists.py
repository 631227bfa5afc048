"""Text readers, code-list resolution and glyph lettering on small inputs built by the tests."""

import os
import tempfile

from pyspark.sql import functions as F
from geoloom.plans import  countries
from geoloom.sources import text


def test_dirty_reader(spark):
    d = tempfile.mkdtemp(prefix="geoloom-dirty-")
    # made-up rows for the test: a comment line, a stray quote and a reserved header name
    with open(os.path.join(d, "x.tsv"), "w") as f:
        f.write("# exported\nid\torder\tname\n1\tA\tthe \"big\" one\n2\tB\tplain\n")
    got = text.read_dirty(spark, d, rename={"order": "ordername"}).orderBy("id").collect()
    assert [r.asDict() for r in got] == [{"id": "1", "ordername": "A", "name": "the 'big' one"},
                                         {"id": "2", "ordername": "B", "name": "plain"}]


def test_resolve_list(spark):
    # made-up codes and names for the test
    df = spark.createDataFrame([("X", "aa-X,bbb,zz,cc"), ("Y", "")], "iso string, languages string")
    lk = spark.createDataFrame([("aa", "aaa", "Alpha  one"), (None, "bbb", " Beta"), ("cc", "ccc", "Gamma")],
                               "code2 string, code3 string, name string")
    got = {r.iso: r.names for r in countries.resolve_list(df, "iso", "languages", lk).collect()}
    assert got["X"] == ["Alpha one", "Beta", None]
    assert got["Y"] == [None]
