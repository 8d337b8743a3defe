"""The fleet's past: status periods of every unit, from its field reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import as_timestamp, is_blank, normalize_key, strip


def unit_status_periods(field_units: DataFrame) -> DataFrame:
    """One row per serial and period of unchanged status, from raw field reports.

    A period lasts from its first report to the next period's (``valid_to`` NULL: still
    running) and counts its reports. Reports without a serial or status are ignored; of a
    serial's reports that arrived together only the one with the greatest ``source_file``, then
    status, counts. Upper and lower case don't make a difference between statuses.

    Reports that arrived together are reduced before the shuffle, so a serial brings at most one
    row per arrival time to its window, however often it is reported. One window finds where the
    status changes; the periods' ends and counts follow from the neighbouring changes.
    """
    reports = (
        field_units.where(~is_blank("serial_number") & ~is_blank("status"))
        .groupBy(normalize_key("serial_number").alias("serial_number"), "received_at")
        .agg(F.max(F.struct("source_file", strip("status").alias("status")))["status"].alias("status"))
    )
    in_order = Window.partitionBy("serial_number").orderBy("received_at")
    before = F.lag(F.lower("status")).over(in_order)
    changes = reports.select(
        "serial_number", "status", "received_at", F.row_number().over(in_order).alias("_place"),
        F.count(F.lit(1)).over(Window.partitionBy("serial_number")).alias("_all"),
        (before.isNull() | (before != F.lower("status"))).alias("_changed"),
    ).where("_changed")
    following = F.coalesce(F.lead("_place").over(in_order), F.col("_all") + 1)
    return changes.select(
        "serial_number", "status", F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"), (following - F.col("_place")).alias("reports"),
    )


def status_at(periods: DataFrame, moment: str | dt.datetime) -> DataFrame:
    """The status that each serial had at ``moment``; serials first reported later are left out."""
    at = as_timestamp(moment)
    running = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return periods.where(running).select("serial_number", "status")
