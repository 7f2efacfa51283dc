"""Purchase-line operators."""

from covisit.operators import baskets as bsk


def _counts(df):
    return {(r.p1, r.p2): r.n for r in df.collect()}


def test_purchase_pairs(spark):
    lines = spark.createDataFrame(
        [('"b1","P-1,Q-1,R-1"',), ('"b2","P-1,P-2,Q-1"',), ('"b3","P-1,,Q-1"',),
         ('"b4","P-1"',), ("",), ("   ",)], "line string")
    assert _counts(bsk.purchase_pairs(lines)) == {("P", "Q"): 2, ("Q", "R"): 1}


def test_purchase_pairs_raw_tokens(spark):
    # A quoted list ending in a comma leaves a lone quote as the last token;
    # it is not blank, so it pairs with an empty product.
    lines = spark.createDataFrame([('"b","S-L,"',), ("b,S-1,T-2,",)], "line string")
    assert _counts(bsk.purchase_pairs(lines)) == {("S", ""): 1, ("S", "T"): 1}


def test_parse_and_normalize(spark):
    lines = spark.createDataFrame(
        [(1, '"id1","A-BLK-M,,B",'), (2, "id2"), (3, " \t"), (4, "id3, C-1")],
        "line_id long, line string")
    parsed = {r.line_id: (r.basket_id, r.items) for r in bsk.parse_basket_lines(lines).collect()}
    assert parsed == {1: ("id1", ["A-BLK-M", "", "B"]), 2: ("id2", []), 4: ("id3", [" C-1"])}
    norm = {r.line_id: r.products
            for r in bsk.normalize_baskets(bsk.parse_basket_lines(lines)).collect()}
    assert norm == {1: ["A", "", "B"], 2: [], 4: [" C"]}


def test_neighbour_pairs_break_on_null(spark):
    rows = [(1, 1, 10), (1, 2, None), (1, 3, 11), (1, 4, 12), (1, 5, 12), (2, 1, 12), (2, 2, 10)]
    df = spark.createDataFrame(rows, "o long, ln int, part long")
    got = _counts(bsk.neighbour_pair_counts(df, "o", ["ln"], "part"))
    assert got == {(11, 12): 1, (12, 10): 1}


def test_split_pair_key(spark):
    docs = spark.createDataFrame([("A|B", 3), ("A|B|C", 1)], "_id string, value long")
    got = [(r.p1, r.p2, r["count"]) for r in bsk.split_pair_key(docs).collect()]
    assert got == [("A", "B", "3"), ("A", "B", "1")]
