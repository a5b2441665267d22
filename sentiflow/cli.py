"""Run one job from the command line.

    python -m sentiflow.cli <job> <table folder> [--show N] [--out PATH] [--format parquet|json|csv]
    python -m sentiflow.cli import_reviews <table folder> --file reviews.csv
    python -m sentiflow.cli score_texts <table folder> --text "Great sound" --text "Broke at once"

Jobs are the functions of ``sentiflow.plans`` that take (spark, folder); ``--list`` names them.
"""

from __future__ import annotations

import argparse
import inspect

from sentiflow.plans import (dashboard, evaluation, messaging, monitoring, profiles, repair, review_text, scoring, streams, term_features,
                             training)
from sentiflow.session import build_session

MODULES = (dashboard, review_text, term_features, training, evaluation, scoring, messaging, streams, monitoring, repair, profiles)


def jobs() -> dict[str, object]:
    """Every public plan function that takes (spark, root) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(description="Run a sentiflow job over a folder of review tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result here instead of only printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--file", dest="path", help="review file (.csv or JSON Lines) for import_reviews")
    parser.add_argument("--text", dest="texts", action="append", help="a text for score_texts; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.root:
        parser.error("give a job name from --list and a table folder")
    given = {name: getattr(args, name, None) for name, parameter in inspect.signature(registry[args.job]).parameters.items()
             if name not in ("spark", "root") and parameter.default is inspect.Parameter.empty}
    if None in given.values():
        parser.error(f"{args.job} needs --file" if "path" in given else f"{args.job} needs --text")
    spark = build_session(app_name=f"sentiflow-{args.job}")
    result = registry[args.job](spark, args.root, **given)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
