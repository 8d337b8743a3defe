"""Parquet tables: reading input folders and writing managed output tables.

Input tables are single Parquet datasets named ``<root>/<name>.parquet``.

Output tables written by the jobs are *versioned folders*: every full replace writes a new
``v-<number>-<id>`` sub-folder, numbered one above the newest, and a version counts only once Spark's job commit has
written its ``_SUCCESS`` marker. Readers take the newest committed version, so a replace is
atomic for readers, a failed write leaves the previous table in place, and a table can be
rebuilt from its own current contents. Appended rows lie in ``a-<number>-<key>`` folders
beside the version they extend and count under the same condition. Old versions are kept;
retention is left to the operator. A table has a single writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
# Takes about a third less space than Spark's default.
COMPRESSION = "zstd"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem for ``path`` (works for local, HDFS and object stores)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _committed(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the committed folders of ``path`` that start with ``prefix``, in order."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(
        name for name in names
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}/{SUCCESS}"))
    )


def _number(version: str | None) -> int:
    """The number in a version's name; 0 before the first version."""
    return int(version.rsplit("/", 1)[-1].split("-")[1]) if version else 0


def current_version(spark: SparkSession, path: str) -> str | None:
    """Full path of the newest committed version of table ``path``, or None."""
    versions = _committed(spark, path, "v-")
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def _current_folders(spark: SparkSession, path: str) -> list[str]:
    """The current version, if any, and what was appended to it."""
    version = current_version(spark, path)
    added = _committed(spark, path, f"a-{_number(version):015d}-")
    return ([version] if version else []) + [f"{path.rstrip('/')}/{name}" for name in added]


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_current_folders(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a managed table, appended rows included."""
    folders = _current_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(*folders)


def _new_version_path(spark: SparkSession, path: str) -> str:
    """A folder that sorts after every committed version, whatever the machine's clock says."""
    number = _number(current_version(spark, path)) + 1
    return f"{path.rstrip('/')}/v-{number:015d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace table ``path`` in full with ``df`` and return the table as written.

    The rows go to a new version folder; readers switch to it only when the write has
    committed, so a rerun never duplicates rows and a failed run replaces nothing (the
    uncommitted folder it started is removed).
    """
    target = _new_version_path(df.sparkSession, path)
    _write_whole(df, target)
    return df.sparkSession.read.parquet(target)


def _write_whole(df: DataFrame, target: str) -> None:
    """Write ``df`` to the new folder ``target``, or leave no folder."""
    try:
        df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
    except Exception:
        _discard(df.sparkSession, target)
        raise


def _discard(spark: SparkSession, version: str) -> None:
    """Remove a version folder this run created but could not commit."""
    fs, jpath, _ = _fs(spark, version)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def append_rows(df: DataFrame, path: str, key: str | None = None) -> None:
    """Append ``df`` to the current version of table ``path`` (creating it if absent).

    Readers see all new rows or, if the write fails, none. Rows with a ``key`` that the
    current version already has are taken for a repeat and not appended again.
    """
    spark = df.sparkSession
    prefix = f"a-{_number(current_version(spark, path)):015d}-{key or uuid.uuid4().hex[:8]}-"
    if not _committed(spark, path, prefix):
        _write_whole(df, f"{path.rstrip('/')}/{prefix}{uuid.uuid4().hex[:8]}")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Export ``df`` as headed UTF-8 CSV as a new version of export ``path``.

    Like tables, an export is replaced by writing a new committed version folder, which
    :func:`current_version` finds; the previous export is never deleted. Values keep
    their surrounding white space and NULL is an empty field. The parts are written in
    parallel, each with its header, in the order of ``df``'s partitions (a sorted frame
    gives sorted parts). ``single_file`` funnels the export through one task, for small
    outputs only. Returns the version folder.
    """
    target = _new_version_path(df.sparkSession, path)
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(target)
    )
    return target
