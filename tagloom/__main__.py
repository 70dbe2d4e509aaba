"""Command line: run one job over an input folder.

    python -m tagloom list
    python -m tagloom tag_user_type /data/profile_inputs --show 20
    python -m tagloom profile_publish /data/profile_inputs --output /data/profile_out
    python -m tagloom tag_user_time /data/profile_inputs --rules rules.json --show 20

With ``--output`` the job's own tables are published there and its result is
also written as parquet under ``<output>/results/<job>``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

from . import jobs
from .plans.base import profile_rules
from .rules import DEFAULT_RULES, ProfileRules
from .session import OUTPUT_DIR_KEY, build_session


def job_table() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagloom", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("input", nargs="?", help="folder of raw parquet tables")
    parser.add_argument("--output", help="folder for published tables and the result")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--rules", help="JSON file with the bands, scores or eligibility to use instead of the default ones")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    table = job_table()
    if args.job == "list":
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in table or not args.input:
        parser.error("give a job from 'list' and an input folder")
    extra = {OUTPUT_DIR_KEY: args.output} if args.output else {}
    spark = build_session(master=args.master, extra=extra) if args.master else build_session(extra=extra)
    rules = ProfileRules.from_json(Path(args.rules).read_text(encoding="utf-8")) if args.rules else DEFAULT_RULES
    with profile_rules(rules):
        result = table[args.job](spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(f"{args.output.rstrip('/')}/results/{args.job}")
    if args.show:
        result.show(args.show, truncate=False)
    elif not args.output:
        print(result.count(), "rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
