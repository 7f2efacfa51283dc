"""Keyword tables are found like keyword by keyword."""

from covisit.operators.keywords import find_keywords


def test_equals_search_by_keyword(spark):
    lines = [(1, "the other theatre"), (2, "é the 😀the"), (3, None), (4, ""), (5, "aaaa"), (5, "aaaa"), (None, "a.b")]
    keywords = ["the", "other", "a", "aa", "aaa", "😀", "é t", "a.b", "x", "", None, "the"]
    table = spark.createDataFrame(lines, "line_id long, line string")
    names = spark.createDataFrame([(k,) for k in keywords], "word string")
    expected = sorted((k, str(n), len(t[:t.index(k)].encode())) for k in {k for k in keywords if k}
                      for n, t in lines if t and k in t)
    for block_chars in (8 << 20, 4):
        found = find_keywords(table, names, block_chars=block_chars).collect()
        assert sorted((r.keyword, str(r.line_id), r.pos) for r in found) == expected


def test_many_keywords_in_one_pass(spark):
    names = spark.range(100_000).selectExpr("concat('w', id, ';')")
    lines = spark.range(1_000).selectExpr("id AS line_id", "concat('w', id * 100, '; w', id, ';') AS line")
    found = find_keywords(lines, names)
    assert found.count() == 1_999
    assert found.where("pos = 0").count() == 1_000


def test_no_keywords(spark):
    lines = spark.createDataFrame([(1, "a")], "line_id long, line string")
    assert find_keywords(lines, spark.createDataFrame([], "word string")).count() == 0
