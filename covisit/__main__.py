"""Command line: run a whole job, or one of its stages, over stored inputs.

    spark-submit covisit/__main__.py refresh --tables TABLES_DIR --out OUT_DIR
    python -m covisit similar-items --tables TABLES_DIR --out OUT_DIR [--k 20]
    python -m covisit rank-scores --scores SCORES_DIR --out OUT_DIR [--k 20]
    python -m covisit viewed-next --tables TABLES_DIR --out OUT_DIR
    python -m covisit export-sessions --tables TABLES_DIR --out OUT_DIR
    python -m covisit bought-together --tables TABLES_DIR --out OUT_DIR
    python -m covisit clean-views --tables TABLES_DIR --out OUT_DIR
    python -m covisit word-count --text TEXT_DIR --out OUT_DIR [--lower] [--skip PATTERN_FILE ...]

``TABLES_DIR`` holds ``pview.parquet``, ``basket_lines.parquet`` and ``sku_tags.parquet``,
as far as the job needs them.  ``SCORES_DIR`` is the folder of pair scores that
``similar-items`` stores.  Outputs are JSON documents (``--format`` picks another
Spark data source), apart from session lists (text) and clean views (Parquet).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from covisit.operators.text import word_count
from covisit.plans.bought_together import run_bought_together
from covisit.plans.clean_views import run_clean_views
from covisit.plans.refresh import run_refresh
from covisit.plans.similar_items import run_rankings, run_similar_items
from covisit.plans.viewed_next import run_session_export, run_viewed_next
from covisit.session import build_session
from covisit.sources import read_lines, read_skip_patterns, read_table, read_view_table, write_documents


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    report = run_refresh(spark, read_view_table(spark, args.tables),
                         read_table(spark, args.tables, "basket_lines"), args.out, fmt=args.format)
    return {r.output: r.rows for r in report.collect()}


def _similar_items(spark: SparkSession, args: argparse.Namespace) -> dict[str, str]:
    return run_similar_items(spark, read_view_table(spark, args.tables), args.out, k=args.k,
                             block_size=args.block_size, resume=not args.no_resume, fmt=args.format)


def _rank_scores(spark: SparkSession, args: argparse.Namespace) -> dict[str, str]:
    return run_rankings(spark, args.scores, args.out, k=args.k, fmt=args.format)


def _viewed_next(spark: SparkSession, args: argparse.Namespace) -> str:
    return run_viewed_next(spark, read_view_table(spark, args.tables), args.out, fmt=args.format)


def _export_sessions(spark: SparkSession, args: argparse.Namespace) -> str:
    run_session_export(read_view_table(spark, args.tables), args.out)
    return args.out


def _bought_together(spark: SparkSession, args: argparse.Namespace) -> str:
    lines = read_table(spark, args.tables, "basket_lines").select("line")
    return run_bought_together(spark, lines, args.out, fmt=args.format)


def _clean_views(spark: SparkSession, args: argparse.Namespace) -> dict[str, str]:
    return run_clean_views(spark, read_view_table(spark, args.tables),
                           read_table(spark, args.tables, "sku_tags"), args.out)


def _word_count(spark: SparkSession, args: argparse.Namespace) -> str:
    counts = word_count(read_lines(spark, args.text), "line", lower=args.lower,
                        skip_patterns=read_skip_patterns(spark, args.skip))
    write_documents(counts, args.out, key_cols=("word",), fmt=args.format)
    return args.out


# Job -> what runs it and the option that names its input.
JOBS = {
    "refresh": (_refresh, "--tables"),
    "similar-items": (_similar_items, "--tables"),
    "rank-scores": (_rank_scores, "--scores"),
    "viewed-next": (_viewed_next, "--tables"),
    "export-sessions": (_export_sessions, "--tables"),
    "bought-together": (_bought_together, "--tables"),
    "clean-views": (_clean_views, "--tables"),
    "word-count": (_word_count, "--text"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="covisit")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, (run, source) in JOBS.items():
        job = jobs.add_parser(name)
        job.set_defaults(run=run)
        job.add_argument(source, required=True)
        job.add_argument("--out", required=True)
        job.add_argument("--format", default="json")
        if name in ("similar-items", "rank-scores"):
            job.add_argument("--k", type=int, default=20)
        if name == "similar-items":
            job.add_argument("--block-size", type=int, default=500)
            job.add_argument("--no-resume", action="store_true",
                             help="recompute every stage instead of restarting a stopped run")
        if name == "word-count":
            job.add_argument("--lower", action="store_true", help="lower-case the text first")
            job.add_argument("--skip", nargs="*", default=[], metavar="PATTERN_FILE",
                             help="files of regular expressions, one a line, to delete before counting")
    args = parser.parse_args(argv)
    done = args.run(build_session(), args)
    print(done if isinstance(done, str) else json.dumps(done))


if __name__ == "__main__":
    main()
