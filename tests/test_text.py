"""Text operators."""

from pyspark.sql import functions as F

from covisit.functions.text import java_split, json_field_as_written, utf8_byte_position
from covisit.operators import text as txt


def _wc(df):
    return {r.word: r.n for r in df.collect()}


def test_whitespace_word_count(spark):
    df = spark.createDataFrame([("owl fox owl",), (None,), ("a b\tc\fd",)], "x string")
    assert _wc(txt.word_count(df, "x")) == {"owl": 2, "fox": 1, "a b": 1, "c": 1, "d": 1}


def test_split_word_count_empty_tokens(spark):
    df = spark.createDataFrame([(" a b ",), ("",), ("  ",), (None,)], "line string")
    assert _wc(txt.word_count(df, "line", tokenizer="split")) == {"": 2, "a": 1, "b": 1}


def test_filtered_word_count(spark):
    df = spark.createDataFrame([("The cat, the other.",)], "line string")
    got = _wc(txt.word_count(df, "line", lower=True, skip_patterns=["[,.]", "the"]))
    assert got == {"cat": 1, "or": 1}


def test_corpus_stats(spark):
    df = spark.createDataFrame([("rain falls on slate",), ("slate dries",), ("rain falls again",)],
                               "line string")
    r = txt.corpus_stats(df, "line").collect()[0]
    assert (r.records, r.words, r.distinct_words) == (3, 9, 6)


def test_corpus_stats_empty(spark):
    r = txt.corpus_stats(spark.createDataFrame([(None,)], "line string"), "line").collect()[0]
    assert (r.records, r.words, r.distinct_words) == (1, 0, 0)


def test_keyword_byte_position(spark):
    df = spark.createDataFrame([("é cat",), ("dog",), ("cat cat",)], "line string")
    got = [(r.line, r.pos) for r in txt.keyword_search(df, "line", "cat").collect()]
    assert got == [("é cat", 3), ("cat cat", 0)]


def test_java_split(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (",,",), (",a",), ("a,,\n",), (None,)], "s string")
    got = [r.t for r in df.select(java_split("s", ",").alias("t")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a"], ["a", "", "\n"], None]


def test_split_of_a_long_blank_run_is_quick(spark):
    df = spark.createDataFrame([("a" + " " * 200_000 + "b ",)], "line string")
    assert _wc(txt.word_count(df, "line", tokenizer="split")) == {"a": 1, "b": 1}


def test_words_by_frequency_positions(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "word string, n long")
    got = [(r.position, r.word) for r in txt.words_by_frequency(counts).collect()]
    assert sorted(got) == [(1, "c"), (2, "a"), (3, "b")]


def test_range_sorted_files(spark, tmp_dir):
    words = spark.range(200).select(F.format_string("w%03d", "id").alias("word"))
    counts = words.withColumn("n", F.lit(1))
    txt.range_sorted(counts, "word", 4).select("word").write.text(f"{tmp_dir}/out")
    import glob
    parts = sorted(glob.glob(f"{tmp_dir}/out/part-*"))
    assert len(parts) == 4
    chunks = [open(p).read().split() for p in parts]
    assert all(c == sorted(c) for c in chunks)
    flat = [w for c in chunks for w in c]
    assert flat == sorted(flat) and len(flat) == 200


def test_utf8_position_expression(spark):
    df = spark.createDataFrame([("ωthe",)], "s string")
    assert df.select(utf8_byte_position("s", "the")).collect()[0][0] == 2


def test_json_numbers_keep_their_digits(spark):
    rows = {'{"k": 1.50}': "1.50", '{"a": "k: 2, \\"3", "k":-1e2, "b": [4]}': "-1e2", '{"k": "7 of 9"}': "7 of 9",
            '{"k": {"x": 1.0}}': '{"x":1.0}', '{"k": true}': "true", '{"k": null}': None, "k 5": None, '{"k": 69}': "69"}
    df = spark.createDataFrame([(r,) for r in rows], "props string")
    got = df.select("props", json_field_as_written("props", "$.k").alias("k")).collect()
    assert {r.props: r.k for r in got} == rows
