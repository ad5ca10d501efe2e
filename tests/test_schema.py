"""Schema inference rules, table types and conformance on small made-up records."""

from pyspark.sql import functions as F
from tidewater.operators import paths as P
from tidewater.operators import schema as S
from tidewater.sinks import tables as TB


def records(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "rid int, text string")
    return df.select("rid", F.parse_json("text").alias("record"))


def inferred(spark, texts, keep_nulls=False):
    obs = P.walk(records(spark, texts))
    return {tuple(r.path): (r.field_type, r.mode, r.conflict) for r in S.infer(obs, keep_nulls).collect()}


def test_kind_rules(spark):
    got = inferred(
        spark,
        [
            '{"a": 1, "b": 1, "c": "12", "d": "2024-01-01 00:00:07.000001", "e": "2024-01-01", "f": "2024-01-01",'
            ' "g": {"x": 1}, "h": [{"x": 1}], "n": null, "z": [], "m": 1}',
            '{"a": null, "b": 2.5, "c": "true", "d": "2024-01-01T00:00:07Z", "e": "2024-01-01", "f": "soon",'
            ' "g": {"y": [true]}, "h": [{"y": "s"}], "n": null, "z": [], "m": 2}',
            '{"m": "x", "h": []}',
        ],
    )
    assert got[("a",)] == ("INTEGER", "NULLABLE", False)
    assert got[("b",)] == ("FLOAT", "NULLABLE", False)
    assert got[("c",)] == ("STRING", "NULLABLE", False)
    assert got[("d",)] == ("TIMESTAMP", "NULLABLE", False)
    assert got[("e",)] == ("DATE", "NULLABLE", False)
    assert got[("f",)] == ("STRING", "NULLABLE", False)
    assert got[("g",)] == ("RECORD", "NULLABLE", False)
    assert got[("g", "y")] == ("BOOLEAN", "REPEATED", False)
    assert got[("h",)] == ("RECORD", "REPEATED", False)
    assert got[("h", "y")] == ("STRING", "NULLABLE", False)
    assert got[("m",)] == ("INTEGER", "NULLABLE", True)
    assert ("n",) not in got and ("z",) not in got


def test_placeholders_and_conflicting_arrays(spark):
    texts = ['{"n": null, "z": [], "o": {}, "aa": [[1]], "mx": [1, "x"], "Key": 1, "key": 2}']
    got = inferred(spark, texts, keep_nulls=True)
    assert got[("n",)] == ("STRING", "NULLABLE", False)
    assert got[("z",)] == ("STRING", "REPEATED", False)
    assert ("o",) not in got
    assert got[("aa",)][2] is True
    assert got[("mx",)][2] is True
    assert got[("Key",)][2] is True and got[("key",)][2] is True


def test_spark_types_from_field_list(spark):
    fields = spark.createDataFrame(
        [
            ("t", 0, ["Id"], "STRING", "REQUIRED"),
            ("t", 1, ["Transfers"], "RECORD", "REPEATED"),
            ("t", 2, ["Transfers", "FromId"], "STRING", "NULLABLE"),
            ("t", 3, ["Transfers", "At"], "TIMESTAMP", "NULLABLE"),
            ("t", 4, ["Survey"], "RECORD", "NULLABLE"),
            ("t", 5, ["Survey", "Score"], "INTEGER", "NULLABLE"),
        ],
        "table_name string, position int, path array<string>, field_type string, mode string",
    )
    got = {r.path[0]: r.spark_type for r in S.spark_type_strings(fields).where(F.size("path") == 1).collect()}
    assert got == {
        "Id": "string",
        "Transfers": "array<struct<FromId:string,At:timestamp>>",
        "Survey": "struct<Score:bigint>",
    }


def test_saved_versions_tell_what_changed(spark, scratch):
    fields = [("t", ["Id"], "STRING", "REQUIRED"), ("t", ["S"], "RECORD", "NULLABLE"), ("t", ["S", "x"], "INTEGER", "NULLABLE")]
    first = TB.fields_to_struct(fields)
    second = TB.fields_to_struct([("t", ["Id"], "STRING", "NULLABLE"), *fields[1:], ("t", ["S", "y"], "DATE", "REPEATED")])
    for version, schema in enumerate((first, first, second), 1):
        TB.save_schema(spark, f"{scratch}/t", schema, version, f"load {version}")
    changes = [(r.version, r.cause, r.path, r.change, r.field_type, r.mode) for r in TB.schema_changes(spark, f"{scratch}/t").collect()]
    assert changes[3:] == [(3, "load 3", ["Id"], "relaxed", "STRING", "NULLABLE"), (3, "load 3", ["S", "y"], "added", "DATE", "REPEATED")]
    assert [x[3] for x in changes[:3]] == ["start"] * 3
