"""Run one job from the command line.

    python -m casecost case_billing /data/hospital --start 2025-05-01 --end 2025-05-31 \
        --output /reports/case_billing_2025_05

    python -m casecost case_profitability /data/hospital --levy-name "A. SILVA" \
        --rule revenue_tax_rate=0.14 --storage /reports/profitability

The job reads the source tables under the given folder. With ``--output``
the result is written there as Parquet (replacing what was there), else its
row count and first rows are printed. ``--storage`` names the folder where
backfills, merged tables, run folders and streams keep what they resume from.
``--list`` shows the jobs.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from casecost import jobs
from casecost.params import MarginAssumptions, Period, ProfitRules
from casecost.sources.sinks import export_report
from casecost.streaming import jobs as streaming_jobs


def available() -> dict:
    out = {}
    for module in (jobs, streaming_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                out[name] = fn
    return out


def _changed(constants: type, settings: list[str], **changed: object) -> ProfitRules | MarginAssumptions:
    """The report's constants, with those given as NAME=VALUE in place of the usual ones."""
    kinds = {f.name: type(f.default) for f in fields(constants) if f.name != "levy_names"}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in kinds:
            raise ValueError(f"no rule {name!r}; there are {', '.join(kinds)}")
        try:
            changed[name] = kinds[name](value)
        except ArithmeticError:
            raise ValueError(f"rule {name} needs a number, not {value!r}") from None
    return constants(**changed)


def _job_arguments(args: argparse.Namespace, takes: set[str]) -> dict:
    """The options given, by the names of the job's parameters."""
    given = {}
    if args.rule or (args.levy_name and "levy_names" not in takes):
        given["rules"] = _changed(ProfitRules, args.rule, levy_names=tuple(args.levy_name or ()))
    elif args.levy_name:
        given["levy_names"] = args.levy_name
    if args.assumption:
        given["assumptions"] = _changed(MarginAssumptions, args.assumption)
    months = {"first": args.first_month, "last": args.last_month, "rerun": args.rerun_month, "months": args.month}
    for name, value in months.items():
        if value:
            given[name] = value
    if args.storage:
        given[next((x for x in ("output", "output_root", "root") if x in takes), "storage")] = args.storage
    if unknown := set(given) - takes:
        raise ValueError(f"takes no {', '.join(sorted(unknown))}")
    return given


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m casecost", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--start", type=date.fromisoformat)
    parser.add_argument("--end", type=date.fromisoformat)
    parser.add_argument("--whole-end-day", action="store_true")
    parser.add_argument("--first-month", type=date.fromisoformat, help="first month of a backfill (any day of it)")
    parser.add_argument("--last-month", type=date.fromisoformat)
    parser.add_argument("--rerun-month", type=date.fromisoformat, action="append", help="compute a stored month again")
    parser.add_argument("--month", type=date.fromisoformat, action="append", help="a month to close (any day of it, repeatable)")
    parser.add_argument("--assumption", action="append", default=[], metavar="NAME=VALUE", help="a constant of the margin report")
    parser.add_argument("--levy-name", action="append", help="physician who owes the anesthesia levy (repeatable)")
    parser.add_argument("--rule", action="append", default=[], metavar="NAME=VALUE", help="a constant of the profitability report")
    parser.add_argument("--storage")
    parser.add_argument("--output")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    fn = registry[args.job]
    kwargs = {}
    if args.start or args.end:
        if not (args.start and args.end):
            parser.error("--start and --end go together")
        if "period" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no period")
        kwargs["period"] = Period(args.start, args.end, args.whole_end_day)
    try:
        kwargs |= _job_arguments(args, set(inspect.signature(fn).parameters))
    except ValueError as problem:
        parser.error(f"{args.job}: {problem}")
    spark = SparkSession.builder.appName(f"casecost-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    df = fn(spark, args.source_dir, **kwargs)
    if args.output:
        export_report(df, args.output)
        print(f"wrote {args.output}")
    else:
        print(f"{df.count()} rows")
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
