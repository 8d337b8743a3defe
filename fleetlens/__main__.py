"""Run one job from the command line.

    python -m fleetlens JOB ROOT [--out FOLDER] [--result PATH] [--param name=value ...]

``ROOT`` is the folder of ``<table>.parquet`` inputs. Jobs that write tables take
``--out``. ``--result`` writes the job's returned table as Parquet (a new version of a
managed table); without it the first rows are shown. Parameters are passed as keyword
arguments (dates as ISO text, numbers as numbers).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from fleetlens.plans import field, fleet, investment, market, sales
from fleetlens.session import local_session
from fleetlens.sources.tables import replace_table

MODULES = (field, fleet, investment, market, sales)


def jobs() -> dict:
    """Every job of ``fleetlens.plans`` taking ``(spark, root, ...)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    for parse in (int, float, dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m fleetlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--result")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--cores", type=int, help="run on this machine with so many cores")
    args = parser.parse_args(argv)

    fn = available[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.out:
        kwargs["out"] = args.out
    spark = local_session(cores=args.cores) if args.cores else SparkSession.builder.appName("fleetlens").getOrCreate()
    df = fn(spark, args.root, **kwargs)
    if args.result:
        replace_table(df, args.result)
    else:
        df.show(20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
