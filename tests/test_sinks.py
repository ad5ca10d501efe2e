"""Archive round trip and tables whose schema grows."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidewater.sinks import tables as TB


def test_added_fields_read_null_in_old_files(spark, scratch):
    table = os.path.join(scratch, "t")
    old = T.StructType([T.StructField("Id", T.StringType()), T.StructField("S", T.StructType([T.StructField("a", T.LongType())]))])
    rows = spark.createDataFrame([("x", (1,))], old).withColumn("p", F.lit("old"))
    TB.load(spark, table, rows, T.StructType(list(old.fields) + [T.StructField("p", T.StringType())]), ["p"], version=1)
    wide = TB.evolve(
        T.StructType(list(old.fields) + [T.StructField("p", T.StringType())]),
        T.StructType([T.StructField("S", T.StructType([T.StructField("b", T.LongType())])), T.StructField("C", T.StringType())]),
    )
    new = spark.createDataFrame([("y", (2, 3), "new", "web")], wide)
    TB.load(spark, table, new, wide, ["p"], version=2)
    got = {r.Id: (r.S.a, r.S.b, r.C) for r in TB.read(spark, table).collect()}
    assert got == {"x": (1, None, None), "y": (2, 3, "web")}
    assert [f.name for f in TB.read_schema(spark, table).fields] == ["Id", "S", "p", "C"]
