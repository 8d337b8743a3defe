"""Shared settings and loaders of the jobs.

Each job takes a Spark session and ``root``, the folder holding the input tables as
``<root>/<name>.parquet``. Report dates and load times are parameters; the defaults
below make reruns reproducible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.quality import TABLES as FLEET_TABLES
from fleetlens.session import output_dir
from fleetlens.sources.tables import read_input

# Default report date of the fleet and consumables jobs.
REPORT_DATE = dt.date(2025, 6, 30)
# Default load time stamped on cleaned field rows.
LOAD_TIME = dt.datetime(2025, 6, 30, 0, 0, 0)


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Input tables ``names`` from folder ``root``."""
    return [read_input(spark, root, n) for n in names]


def fleet_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six fleet database tables of ``root`` by name."""
    return {n: read_input(spark, root, n) for n in FLEET_TABLES}


def job_output(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` if given, else the job's folder under the session's output location."""
    return out.rstrip("/") if out else output_dir(spark, job)


def run_folder(spark: SparkSession, job: str, out: str | None) -> str:
    """A fresh folder for one run of a job that changes a table it starts from."""
    return f"{job_output(spark, job, out)}/run-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions (such as table writes) from parallel driver threads.

    Spark schedules jobs submitted from different threads side by side, so several small
    writes share the cluster instead of queueing. Returns each task's result by name;
    the first failure is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
