import bz2
import os

from pyspark.sql import functions as F

from adpulse import schema as S
from adpulse.operators import ingest as ops
from adpulse.plans import ingest
from adpulse.sources.logs import read_log, read_text_lines
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows


def test_ingest_queries_match_sql(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        con = duck(base)
        for query, sql in [(ingest.parsed_log, ingest.PARSED_LOG_SQL),
                           (ingest.dropped_lines, ingest.DROPPED_LINES_SQL),
                           (ingest.file_audit, ingest.FILE_AUDIT_SQL),
                           (ingest.parse_errors, ingest.PARSE_ERRORS_SQL),
                           (ingest.area_funnel_from_lines, ingest.AREA_FUNNEL_FROM_LINES_SQL)]:
            assert_same_rows(spark_rows(query(spark, base)), duck_rows(con, sql))


def _line(values):
    fields = [""] * 85
    for index, value in values.items():
        fields[index] = value
    return ",".join(fields)


def test_number_rules(spark):
    # made-up raw fields, some deliberately malformed, for the test
    ints = ["12", "+12", "-7", "007", "", "abc", "1.5", "1e3", " 12", "2147483648"]
    want_int = [12, 12, -7, 7, 0, 0, 0, 0, 0, 0]
    doubles = ["1e3", " 12", "1.5d", "NaN", "", "abc", "nan", "inf", "-0.0", "Infinity"]
    rows = [(f"f{i}", i + 1, _line({8: a, 9: b})) for i, (a, b) in enumerate(zip(ints, doubles))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = ops.parse_log(lines).select("requestmode", "adprice").collect()
    assert [r.requestmode for r in got] == want_int
    d = [r.adprice for r in got]
    assert d[:3] == [1000.0, 12.0, 1.5] and d[3] != d[3] and d[4:8] == [0.0] * 4
    assert d[8] == 0.0 and d[9] == float("inf")
    errors = {r.column: r.bad for r in ops.parse_errors(lines).collect()}
    assert errors["requestmode"] == 5 and errors["adprice"] == 3 and len(errors) == 37


def test_line_shapes(spark):
    # made-up raw lines of every shape for the test
    rows = [("a", 1, ""), ("a", 2, "," * 83), ("a", 3, "," * 84), ("a", 4, "s" + "," * 84),
            ("b", 1, "," * 85), ("b", 2, '"x,y"' + "," * 83)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    dropped = {(r.file_name, r.line_no): r.field_count for r in ops.dropped_lines(lines).collect()}
    assert dropped == {("a", 1): 1, ("a", 2): 84}
    audit = {r.file_name: (r.lines, r.kept, r.dropped, r.wide) for r in ops.file_audit(lines).collect()}
    assert audit == {"a": (4, 2, 2, 0), "b": (2, 2, 0, 1)}
    parsed = ops.parse_log(lines).orderBy("sessionid").collect()
    assert [r.sessionid for r in parsed] == ["", "", '"x', "s"]


def test_text_round_trip_with_bzip2(spark, tmp_out):
    folder = os.path.join(tmp_out, "logs")
    os.makedirs(folder)
    lines = [_line({0: f"s{i}", 8: "1", 35: "3", 24: "P", 25: "C"}) for i in range(50)]
    with bz2.open(os.path.join(folder, "a.log.bz2"), "wt") as fh:
        fh.write("\n".join(lines[:30]) + "\n")
    with open(os.path.join(folder, "b.log"), "w") as fh:
        fh.write("\n".join(lines[30:]) + "\nshort,line\n")
    got = read_text_lines(spark, folder)
    rows = got.collect()
    assert len(rows) == 51
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.line))
    assert sorted(n for n, _ in by_file["a.log.bz2"]) == list(range(1, 31))
    assert dict(by_file["b.log"])[21] == "short,line"
    out = os.path.join(tmp_out, "typed")
    qpath = os.path.join(tmp_out, "quarantine")
    ingest.ingest_text_job(spark, folder, out, codec="zstd", quarantine_path=qpath)
    typed = read_log(spark, out)
    assert typed.count() == 50 and typed.columns == list(S.LOG_FIELDS)
    assert spark.read.parquet(qpath).count() == 1


def test_partitioned_round_trip(spark, tmp_out):
    values = ["广东省", "a/b", "001", "", "X "]
    rows = [_line({0: f"s{i}", 24: v, 25: v, 8: "1"}) for i, v in enumerate(values)]
    lines = spark.createDataFrame([("f", i, r) for i, r in enumerate(rows)],
                                  "file_name string, line_no long, line string")
    out = os.path.join(tmp_out, "parts")
    ingest.ingest_lines_job(lines, out, partition_by=list(S.AREA_KEYS))
    back = read_log(spark, out)
    assert back.columns == list(S.LOG_FIELDS)
    got = sorted((r.provincename, r.cityname) for r in back.collect())
    assert got == sorted((v, v) for v in values)
    pruned = back.where(F.col("provincename") == "001")
    assert pruned.count() == 1


def test_legacy_longitude_and_nulls(spark, tmp_out):
    path = os.path.join(tmp_out, "legacy")
    df = spark.createDataFrame([("s1", "116.4", None, None), ("s2", None, "P", 3)],
                               "sessionid string, longT string, provincename string, requestmode int")
    df.write.parquet(path)
    back = read_log(spark, path)
    assert back.columns == list(S.LOG_FIELDS)
    rows = {r.sessionid: (r.long, r.provincename, r.requestmode, r.adprice) for r in back.collect()}
    assert rows == {"s1": ("116.4", "", 0, 0.0), "s2": ("", "P", 3, 0.0)}
    assert dict(back.dtypes)["adprice"] == "double" and dict(back.dtypes)["requestmode"] == "int"


def test_scan_reads_only_used_columns(spark, sf_small):
    plan = ingest.area_funnel_from_lines(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    from adpulse.plans import reports
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = reports.area_funnel_exclusive(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "keywords" not in schema and "provincename" in schema and schema.count(":") == 11


def test_column_parsers_agree_with_ingest(spark):
    from adpulse.functions.parsing import parse_double, parse_int
    # made-up raw fields, some deliberately malformed, for the test
    values = ["12", "+12", "-7", "007", "", "abc", "1.5", "1e3", " 12", "2147483648", "1.5d", "NaN", "nan",
              "inf", "-0.0", "Infinity", "\t3\t", ".5", "5.", "1e"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    lines = spark.createDataFrame([("f", i, _line({8: v, 9: v})) for i, v in enumerate(values)],
                                  "file_name string, line_no long, line string")
    parsed = {r.line_no: (r.requestmode, r.adprice) for r in
              ops.parse_log(lines, keep=("line_no",)).collect()}
    cols = df.select(F.coalesce(parse_int(F.col("v")), F.lit(0)).alias("i"),
                     F.coalesce(parse_double(F.col("v")), F.lit(0.0)).alias("d")).collect()
    for i, r in enumerate(cols):
        a, b = parsed[i]
        assert r.i == a and (r.d == b or (r.d != r.d and b != b)), values[i]


def test_line_numbers_across_file_splits(spark, tmp_out):
    folder = os.path.join(tmp_out, "split-logs")
    os.makedirs(folder)
    # made-up log files large enough to be read in several splits, for the test
    for name, n in (("a.log", 700), ("b.log", 450)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(f"{name}-line-{i:05d}," + "x" * (i % 37) for i in range(1, n + 1)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(rows) == 1150
    for r in rows:
        name = os.path.basename(r.file_name)
        assert r.line.startswith(f"{name}-line-{r.line_no:05d},"), (name, r.line_no, r.line[:20])
