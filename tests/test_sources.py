"""Round trips through the readers and writers."""



from covisit.sources import (
    lines_with_offsets,
    read_interactions,
    read_pair_scores_text,
    read_sequence_files,
    read_view_documents,
    write_documents,
    write_pair_scores_text,
)


def test_view_documents_absent_fields(spark, tmp_dir):
    path = f"{tmp_dir}/docs"
    with open(f"{tmp_dir}/docs.json", "w") as f:
        f.write('{"view_id": 1, "sessionId": " s ", "sku": "\\"A\\""}\n{"view_id": 2}\n')
    df = read_view_documents(spark, f"{tmp_dir}/docs.json")
    assert [tuple(r) for r in df.orderBy("view_id").collect()] == [
        (1, " s ", '"A"', None), (2, None, None, None)]



def test_interactions_keep_spaces(spark, tmp_dir):
    with open(f"{tmp_dir}/i.csv", "w") as f:
        f.write("A , s1\nA , s1\nB,s2\n")
    got = [tuple(r) for r in read_interactions(spark, f"{tmp_dir}/i.csv").collect()]
    assert got == [("A ", " s1"), ("A ", " s1"), ("B", "s2")]


def test_pair_scores_text_round_trip(spark, tmp_dir):
    scores = spark.createDataFrame(
        [("b", "a", 1 / 3, 0.1 + 0.2), ("x,y", "a", 0.5, 0.5), ("c", "b\t", 0.5, 0.5)],
        "p1 string, p2 string, jaccard double, cosine double")
    write_pair_scores_text(scores, f"{tmp_dir}/s")
    back = [tuple(r) for r in read_pair_scores_text(spark, f"{tmp_dir}/s").collect()]
    assert back == [("b", "a", 1 / 3, 0.1 + 0.2)]


def test_documents_rerun_replaces(spark, tmp_dir):
    df = spark.createDataFrame([("b", "a", 1)], "p1 string, p2 string, n long")
    write_documents(df, f"{tmp_dir}/d")
    write_documents(df, f"{tmp_dir}/d")
    back = spark.read.json(f"{tmp_dir}/d").collect()
    assert [(r._id, r.n) for r in back] == [("b|a", 1)]


def test_sequence_files(spark, tmp_dir):
    with open(f"{tmp_dir}/seq.txt", "w") as f:
        f.write("s1\tA,B\ns2\t\n")
    got = {r.session_id: r.items for r in read_sequence_files(spark, f"{tmp_dir}/seq.txt").collect()}
    assert got == {"s1": ["A", "B"], "s2": []}


def test_lines_with_offsets(spark, tmp_dir):
    import os

    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/t.txt", "wb") as f:
        f.write("é a\r\nb\rc\fd\n\nlast\n".encode())
    with open(f"{tmp_dir}/in/u.txt", "wb") as f:
        f.write(b"b")
    got = [tuple(r) for r in lines_with_offsets(spark, f"{tmp_dir}/in").orderBy("offset", "file").collect()]
    assert got == [("t.txt", 0, "é a"), ("u.txt", 0, "b"), ("t.txt", 6, "b"), ("t.txt", 8, "c\fd"),
                   ("t.txt", 12, ""), ("t.txt", 13, "last")]


def test_offsets_over_file_parts_and_byte_order_marks(spark, tmp_dir):
    import os
    import re

    files = {"a.txt": b"\xef\xbb\xbfone\ntwo\r\n", "b.txt": b"\xef\xbb\xbf", "c.txt": b"\r\r\n\n\rx\r", "d.txt": b"",
             "e.txt": "".join(f"line {n} é{chr(13) * (n % 3)}\n" for n in range(500)).encode(),
             "f.txt": b"\xef\xbb\xbfno line feed"}
    os.makedirs(f"{tmp_dir}/in")
    for name, data in files.items():
        with open(f"{tmp_dir}/in/{name}", "wb") as f:
            f.write(data)
    expected = sorted((name, m.start(), m[1].decode()) for name, data in files.items() if name != "b.txt"
                      for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", data) if m[0])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for part in (size, "1000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", part)
            assert sorted(map(tuple, lines_with_offsets(spark, f"{tmp_dir}/in").collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_stored_documents_and_scores_are_compressed(spark, tmp_dir):
    import glob
    from covisit.sources import write_pair_scores_text
    df = spark.range(5000).selectExpr("concat('p', id) AS p1", "'q' AS p2", "0.5D AS jaccard", "0.25D AS cosine")
    write_documents(df, f"{tmp_dir}/docs")
    write_pair_scores_text(df, f"{tmp_dir}/lines")
    for name, back in (("docs", spark.read.json(f"{tmp_dir}/docs")), ("lines", spark.read.text(f"{tmp_dir}/lines"))):
        files = glob.glob(f"{tmp_dir}/{name}/part-*")
        assert files and all(f.endswith(".gz") for f in files) and back.count() == 5000
    write_documents(df, f"{tmp_dir}/plain", options={"compression": "none"})
    assert glob.glob(f"{tmp_dir}/plain/part-*.json")
