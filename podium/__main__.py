"""Run one job from the command line.

    python -m podium JOB STORE [--out FOLDER] [--as-of YYYY-MM-DD] [--term TEXT]
                         [--where CONDITION] [--show N] [--master URL]

Reports write their result as Parquet into --out, or show the first rows when
no folder is given.  Change, SQL and streaming jobs write their tables into
--out (or a fresh folder under the session's checkpoint folder) and show
their outcome table.  --where keeps the rows of one account, for example
"client_id = 5"; Spark applies it before it computes the rest.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
from collections.abc import Callable

from podium.plans import maintenance, reports, sql_functions, upkeep
from podium.streaming import ingest

_WRITES_ITSELF = (maintenance, upkeep, ingest)


def jobs() -> dict[str, tuple[Callable, bool]]:
    """Job name -> (function of (spark, store, ...), whether it writes its own outputs)."""
    found: dict[str, tuple[Callable, bool]] = {}
    for module in (reports, sql_functions, maintenance, upkeep, ingest):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"]:
                found[name] = (fn, module in _WRITES_ITSELF)
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m podium", description="Run one marketplace job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("store", help="folder holding one Parquet file or folder per table")
    parser.add_argument("--out", help="folder for the job's outputs")
    parser.add_argument("--as-of", type=datetime.date.fromisoformat, help="reporting date")
    parser.add_argument("--term", help="text that a search job looks for")
    parser.add_argument("--where", help="SQL condition on the result, such as \"photographer_id = 7\"")
    parser.add_argument("--show", type=int, default=20, help="rows to show when nothing is written")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    args = parser.parse_args(argv)

    fn, writes_itself = known[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of is not None and "as_of" in accepted:
        kwargs["as_of"] = args.as_of
    if args.term is not None:
        if "term" not in accepted:
            parser.error(f"{args.job} takes no search term")
        kwargs["term"] = args.term
    if writes_itself and args.out:
        kwargs["out"] = args.out

    from podium.session import build_session

    spark = build_session(args.master)
    result = fn(spark, args.store, **kwargs)
    if args.where:
        result = result.where(args.where)
    if args.out and not writes_itself:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
