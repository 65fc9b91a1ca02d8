"""Command-line runner: ``python -m scholarkit <job> <snapshot-root> <output>``.

Runs one job over a snapshot and writes its result as Parquet to a new folder.  ``--list`` prints the job names.  Jobs that keep
tables of their own between runs take their folder by ``--out`` or ``--target``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from .plans import (
    approx,
    authors,
    citations,
    concepts,
    disruption,
    exchange,
    explore,
    graph_export,
    graphs,
    identifiers,
    lists,
    loading,
    merging,
    mesh,
    models,
    monitoring,
    quality,
    structure,
    subsets,
    suggestions,
    texts,
    trends,
    upserts,
    venues,
)
from .sources import columnar, snapshot
from .streaming import jobs as streaming_jobs

_MODULES = (
    explore, exchange, lists, loading, citations, authors, concepts, venues, mesh,
    identifiers, quality, texts, approx, graphs, models, monitoring,
    disruption, structure, suggestions, trends, upserts, merging, subsets, graph_export, columnar, snapshot, streaming_jobs,
)


def jobs() -> dict:
    """Every public ``(spark, root, ...)`` job function, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if runnable and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="scholarkit", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="snapshot folder with one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="new Parquet folder for the result")
    parser.add_argument("--out", help="folder of the tables that the job writes or resumes")
    parser.add_argument("--target", help="table that the job updates")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return
    if args.job not in known or not args.root or not args.output:
        parser.error("need a known job, a snapshot root and an output path (see --list)")
    folders = {k: v for k, v in (("out", args.out), ("target", args.target)) if v}
    unknown = set(folders) - set(inspect.signature(known[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no --{sorted(unknown)[0]}")
    spark = SparkSession.builder.appName(f"scholarkit-{args.job}").getOrCreate()
    known[args.job](spark, args.root, **folders).write.parquet(args.output)
