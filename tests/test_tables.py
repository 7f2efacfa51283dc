"""Small-table operators, times and number formatting."""


import pytest
from pyspark.sql import functions as F

from covisit.functions.numbers import java_double_text, shortest_double_text
from covisit.operators import tables as tbl
from covisit.operators.times import label_event_times, normalize_event_times


def test_sort_numbers(spark):
    lines = spark.createDataFrame([("3,1.5,10",), ("3,",)], "line string")
    got = [(r.position, r.value) for r in tbl.sort_numbers(lines).collect()]
    assert sorted(got) == [(1, 1.5), (2, 3.0), (3, 3.0), (4, 10.0)]


def test_sort_numbers_rejects_bad_token(spark):
    lines = spark.createDataFrame([("3,x",)], "line string")
    with pytest.raises(Exception):
        tbl.sort_numbers(lines).collect()


def test_square_keys_widen(spark):
    lines = spark.createDataFrame([("-3\ta",), ("2\tb\textra",), ("50000\t c ",), ("7",)],
                                  "line string")
    got = [(r.key, r.value) for r in tbl.square_keys(lines).collect()]
    assert got == [(4, "b"), (9, "a"), (49, ""), (2500000000, " c ")]


def test_tagged_union(spark):
    from covisit.sources import read_key_value_lines
    first = read_key_value_lines(spark.createDataFrame([("k\t x ",)], "line string"))
    second = read_key_value_lines(spark.createDataFrame([(" k\ty\t7\tz",)], "line string"),
                                  with_int=True)
    got = [tuple(r) for r in tbl.tagged_union({"first": first, "second": second}).collect()]
    assert sorted(got, key=str) == sorted([("k", "first", "x", None), ("k", "second", "y", 7)],
                                          key=str)


def test_tagged_union_short_line_fails(spark):
    from covisit.sources import read_key_value_lines
    bad = read_key_value_lines(spark.createDataFrame([("k\ty",)], "line string"), with_int=True)
    with pytest.raises(Exception):
        bad.collect()


def test_record_similarity(spark):
    records = spark.createDataFrame([("1", ",1, w, s, d,"), ("2", "2, w, s, d,"), ("3", None),
                                     ("4", "")], "id string, text string")
    pairs = spark.createDataFrame([(1, "1", "2"), (2, "3", "3"), (3, "1", "9"), (4, "4", "3")],
                                  "pair_id long, sku_a string, sku_b string")
    got = {r.pair_id: (r.n_common, r.n_union, r.jaccard)
           for r in tbl.record_similarity(records, pairs, "id", "text").collect()}
    assert got == {1: (3, 6, 0.5), 2: (0, 0, None), 4: (0, 1, 0.0)}


def test_pairwise_correlation(spark):
    rows = [(2.0, 5.0, 7.0, 4.0), (4.0, 1.0, 7.0, 9.0), (9.0, 3.0, 7.0, 2.0), (5.0, 8.0, 7.0, 6.0)]
    df = spark.createDataFrame(rows, "c0 double, c1 double, c2 double, c3 double")
    df = df.withColumn("c4", F.col("c0") * 0.1)
    got = {(r.i, r.j): (round(r.uncentered, 6), r.pearson)
           for r in tbl.pairwise_correlation(df, ["c0", "c1", "c2", "c3", "c4"]).collect()}
    assert got[(0, 1)][0] == -0.035814 and round(got[(0, 1)][1], 6) == -0.151674
    assert got[(0, 3)][0] == -0.098946 and round(got[(0, 3)][1], 6) == -0.492941
    assert got[(0, 2)][1] is None and got[(2, 3)][1] is None      # c2 is constant
    assert 0.999999 < got[(0, 4)][1] <= 1


@pytest.mark.parametrize("token", ["12d", "1f", "NaN", "Infinity", "0x1p3", "", "1e"])
def test_sort_numbers_refuses_other_tokens(spark, token):
    df = spark.createDataFrame([(f"1,{token},2",)], "line string")
    with pytest.raises(Exception, match="not a number"):
        tbl.sort_numbers(df).collect()


def test_labels_in_the_hour_a_zone_repeats(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2013-11-03T06:30:00Z",)], "time string")
        assert label_event_times(df).first().short_label == "Nov 03 13 06:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_normalize_event_times(spark):
    times = ["2012-01-20T00:00:00.000Z", "2013-02-26T13:44:56.940Z", "2013-02-26T13:44:56Z",
             "2013-02-30T13:44:56Z", "2013-02-26 13:44:56Z", "2013-02-26T13:44:56+0100",
             "1361886296000", "", None, "2013-02-26T13:44:56.94Z"]
    df = spark.createDataFrame([(t,) for t in times], "time string")
    got = [r.epoch_ms for r in normalize_event_times(df).collect()]
    assert got == [1327017600000, 1361886296940, 1361886296000] + [None] * 7


def test_labels_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2013-02-26T13:44:56Z",)], "time string")
        r = label_event_times(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.day_label, r.smtp_label, r.iso_date, r.short_label, r.us_label) == (
        "26-02-2013", "Tue, 26 Feb 2013 13:44:56 +0000", "2013-02-26", "Feb 26 13 13:44",
        "02/26/13 13:44")


@pytest.mark.parametrize("value,text", [
    (3.0, "3.0"), (1e7, "1.0E7"), (-1.73e-4, "-1.73E-4"), (-203.891, "-203.891"),
    (0.001, "0.001"), (1e23, "1.0E23"), (-0.0, "-0.0"), (12345678.9, "1.23456789E7")])
def test_java_double_text(value, text):
    assert java_double_text(value) == text


def test_shortest_double_text_udf(spark):
    df = spark.createDataFrame([(1e23,), (None,)], "v double")
    assert [r.t for r in df.select(shortest_double_text("v").alias("t")).collect()] == ["1.0E23", None]




def test_sort_then_search_brute_force(spark, data_dir, tmp_dir):
    import pyarrow.parquet as pq

    from covisit.plans.table_jobs import run_sort_then_search
    from covisit.sources import read_table

    tables = f"{data_dir}/sf0.01"
    lines = pq.read_table(f"{tables}/number_lines.parquet").column("line").to_pylist()
    values = sorted(float(tok.strip()) for line in lines for tok in line.rstrip(",").split(","))
    texts = [f"{java_double_text(v)}\t{java_double_text(v)}" for v in values]
    expected = sorted(((t, t.encode().index(b".0")) for t in texts if ".0" in t),
                      key=lambda x: x[0].encode())
    got = run_sort_then_search(spark, read_table(spark, tables, "number_lines"), tmp_dir)
    assert [tuple(r) for r in got.collect()] == expected
