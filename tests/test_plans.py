"""Physical plans and staged-job behaviour."""

import json

from pyspark.sql import functions as F

from covisit.operators import similarity as sim
from covisit.operators.baskets import purchase_pairs
from covisit.operators.sessions import view_transitions
from covisit.plans.similar_items import SUPPORT_SCHEMA, run_pair_scores, run_similar_items
from covisit.sources import read_pair_scores, read_view_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _interactions(spark, data_dir):
    views = read_view_table(spark, f"{data_dir}/sf0.01")
    return views.where("session_id IS NOT NULL AND sku IS NOT NULL AND time IS NOT NULL").select(
        F.col("sku").alias("item"), "session_id")


def test_core_plans_have_no_cartesian_or_python(spark, data_dir):
    inter = _interactions(spark, data_dir)
    views = read_view_table(spark, f"{data_dir}/sf0.01")
    lines = spark.read.parquet(f"{data_dir}/sf0.01/basket_lines.parquet")
    for df in (sim.cooccurrence(inter), sim.pair_scores(inter), view_transitions(views),
               purchase_pairs(lines)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_shuffle(spark, data_dir):
    top = sim.top_similar(sim.pair_scores(_interactions(spark, data_dir)), "jaccard", 20)
    assert "WindowGroupLimit" in _plan(top)


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(sim.item_support(_interactions(spark, data_dir)))
    assert "PushedFilters: [IsNotNull(session_id), IsNotNull(sku), IsNotNull(time)]" in plan
    assert "view_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stopped_run_resumes_only_with_the_same_input(spark, tmp_dir):
    old = spark.createDataFrame([("b", "s"), ("a", "s")], "item string, session_id string")
    new = spark.createDataFrame([("d", "s"), ("c", "s")], "item string, session_id string")
    work = f"{tmp_dir}/job"
    rows = lambda: [tuple(r)[:3] for r in read_pair_scores(spark, f"{work}/pair_scores").collect()]
    stop = lambda: spark.createDataFrame([("incomplete",)], "value string").write.mode(
        "overwrite").text(f"{work}/completed/pair_scores")

    run_pair_scores(spark, old, work)
    # A stopped run goes on from the stored first stage, changed here to show it.
    stop()
    spark.createDataFrame([("y", "s", 1), ("x", "s", 1)], SUPPORT_SCHEMA).write.mode(
        "overwrite").parquet(f"{work}/item_support")
    run_pair_scores(spark, old, work)
    assert rows() == [("y", "x", 1)]
    stop()
    run_pair_scores(spark, new, work)
    assert rows() == [("d", "c", 1)]


def test_rerun_without_resume_replaces(spark, data_dir, tmp_dir):
    inter = _interactions(spark, data_dir)
    work = f"{tmp_dir}/job"
    first = run_pair_scores(spark, inter, work, resume=False)
    n = read_pair_scores(spark, first).count()
    second = run_pair_scores(spark, inter, work, resume=False)
    assert read_pair_scores(spark, second).count() == n


def test_similar_items_documents_unique_after_rerun(spark, data_dir, tmp_dir):
    views = read_view_table(spark, f"{data_dir}/sf0.01")
    out = f"{tmp_dir}/out"
    run_similar_items(spark, views, out)
    targets = run_similar_items(spark, views, out)
    docs = spark.read.json(targets["jaccard"])
    assert docs.count() == docs.select("_id").distinct().count() > 0


def test_run_stages_restart_and_rerun(spark, tmp_dir):
    from covisit.plans.similar_items import run_stages

    calls = []

    def stage(name):
        def write():
            calls.append(name)
            spark.range(1).write.mode("overwrite").parquet(f"{tmp_dir}/{name}")
        return (name, write)

    stages = [stage("a"), stage("b"), stage("c")]
    run_stages(spark, stages[:1], f"{tmp_dir}/log", "input")
    calls.clear()
    run_stages(spark, stages, f"{tmp_dir}/log", "input")    # stopped after "a": restart at "b"
    assert calls == ["b", "c"]
    calls.clear()
    run_stages(spark, stages, f"{tmp_dir}/log", "input")    # finished: a rerun replaces all
    assert calls == ["a", "b", "c"]
    calls.clear()
    run_stages(spark, stages, f"{tmp_dir}/log", "input", resume=False)
    assert calls == ["a", "b", "c"]


def test_command_line_bought_together(spark, data_dir, tmp_dir, capsys):
    from covisit.__main__ import main
    from covisit.operators.baskets import purchase_pairs

    main(["bought-together", "--tables", f"{data_dir}/sf0.01", "--out", f"{tmp_dir}/out"])
    target = capsys.readouterr().out.strip()
    docs = spark.read.json(target)
    lines = spark.read.parquet(f"{data_dir}/sf0.01/basket_lines.parquet")
    assert docs.count() == purchase_pairs(lines).count() > 0


def test_command_line_single_stages(spark, tmp_dir, capsys):
    from covisit.__main__ import main
    from covisit.sources import write_pair_scores

    scores = [("b", "a", 1, 2, 2, 1 / 3, 0.5), ("c", "a", 2, 2, 2, 1.0, 1.0), ("c", "b", 1, 2, 2, 1 / 3, 0.5)]
    write_pair_scores(spark.createDataFrame(
        scores, "p1 string, p2 string, n_both long, n1 long, n2 long, jaccard double, cosine double"),
        f"{tmp_dir}/scores")
    main(["rank-scores", "--scores", f"{tmp_dir}/scores", "--out", f"{tmp_dir}/ranked", "--k", "1"])
    best = spark.read.json(json.loads(capsys.readouterr().out)["cosine"])
    assert {r["_id"] for r in best.collect()} == {"b|a", "c|a"}

    for name, text in (("text", "The cat, the dog.\n\nA cat"), ("first", "[,.]\n\n"), ("second", "the\r\n")):
        with open(f"{tmp_dir}/{name}", "w", newline="") as file:
            file.write(text)
    main(["word-count", "--text", f"{tmp_dir}/text", "--out", f"{tmp_dir}/words", "--lower",
          "--skip", f"{tmp_dir}/first", f"{tmp_dir}/second"])
    assert {r.word: r.n for r in spark.read.json(f"{tmp_dir}/words").collect()} == {"cat": 2, "dog": 1, "a": 1}
