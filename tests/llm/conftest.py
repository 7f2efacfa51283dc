import pytest


@pytest.fixture()
def odd_docs(spark):
    """Documents made up for the tests: null, empty, blank, long and repeated texts, a null id, a clashing column."""
    rows = [(1, "alpha beta gamma delta"), (2, "alpha  beta gamma\ndelta"), (3, None), (4, ""), (5, " \n"),
            (6, "word " * 30_000), (7, "z" * 150_000), (8, "alpha beta gamma delta"), (9, "alpha beta gamma delta"),
            (9, "alpha beta gamma delta"), (None, "no id here"), (10, "ünï © 漢字 text\x00 end")]
    columns = "doc_id long, text string, size string, component_id string, shard string"
    return spark.createDataFrame([(*r, "a", "b", "c") for r in rows], columns)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
