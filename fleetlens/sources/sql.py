"""Running Spark SQL over a set of named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession


def query_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """The result of ``sql``, one SELECT statement (Spark SQL) over ``tables`` by their names.

    The names are known to this statement only: they hide the session's own tables and views of
    the same name for its duration, and no view is left behind. Anything but a single SELECT is
    refused with a ``ValueError`` before it could change anything. The result is a lazy
    DataFrame; Catalyst plans it together with the tables' own plans, so filters and column
    pruning still reach the scans.
    """
    names = ", ".join(f"`{name}` AS (SELECT * FROM {{t{i}}})" for i, name in enumerate(tables))
    text = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    try:
        # Only a query can stand between the parentheses, whatever the text holds.
        return spark.sql(f"WITH {names} SELECT * FROM (\n{text}\n)", **{f"t{i}": df for i, df in enumerate(tables.values())})
    except ParseException as error:
        raise ValueError(f"not a single SELECT statement: {error}") from error
