"""Spark session settings and shared folders.

On a cluster the session comes from the platform; these helpers only read its settings.
``local_session`` builds a session for development and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "fleetlens.output.dir"

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes
# (a side becomes a broadcast only when its measured size is under the threshold),
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "fleetlens",
                  checkpoints: str | None = None) -> SparkSession:
    """A local session for development and tests, with the UI off.

    ``checkpoints`` sets ``spark.checkpoint.dir`` (a static setting, so only at start).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoints:
        builder = builder.config(CHECKPOINT_CONF, checkpoints)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session (development, tests) a fresh scratch
    folder is created and registered. On a cluster an absent setting is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp")))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for the tables and files a job writes when the caller names none.

    ``fleetlens.output.dir`` if set, else a ``fleetlens`` folder under the session's
    warehouse location.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fleetlens"
    return f"{root.rstrip('/')}/{name}"


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make ``package`` (an imported package) importable by Python tasks on the executors.

    Zips the package folder once per Spark context and adds it with ``addPyFile``. Only
    the operators that run Python on executors (workbook decoding,
    forecasting) need it; where the package is installed on the cluster this is harmless.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    root = Path(package.__file__).resolve().parent
    key = (id(sc), str(root))
    if key in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="pkg-", dir=os.environ.get("TMPDIR", "/tmp"))
    archive = os.path.join(folder, f"{root.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for path in root.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts and path.suffix in (".py", ".sql"):
                z.write(path, os.path.join(root.name, path.relative_to(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
