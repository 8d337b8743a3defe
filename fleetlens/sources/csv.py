"""Reading headed CSV exports with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_ORDERS_CSV_SCHEMA = T.StructType([
    T.StructField("serial_number", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
])

# Spark's parser makes its buffer anew for every file; the usual million characters cost more than a small file's rows.
BUFFER_CHARS = 1 << 16


def read_csv(spark: SparkSession, path: str, schema: T.StructType = FIELD_ORDERS_CSV_SCHEMA,
             multi_line: bool = False, null_values: tuple[str, ...] = (), escape: str = "\\") -> DataFrame:
    """Read every CSV file under ``path`` (header row, ``schema`` applied, no inference).

    Values keep their surrounding white space; empty fields, quoted or not, are NULL,
    and so are text fields equal to one of ``null_values``.
    Files are split across tasks unless ``multi_line`` is set for values that span lines.
    ``escape`` stands before a quote inside a quoted value; a quote itself if they are doubled.
    """
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true" if multi_line else "false")
        .option("recursiveFileLookup", "true")
        .option("encoding", "UTF-8")
        .option("escape", escape)
        .option("inputBufferSize", str(BUFFER_CHARS))
        .csv(path)
    )
    return df.select(*[
        F.when(~F.col(f.name).isin("", *null_values), F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])
