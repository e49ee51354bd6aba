"""The CSV export of the message log.

Export files hold a header line and then one message per line: six comma-separated fields
bound by position. A field holding a comma or a quote is enclosed in double quotes, and a
quote inside it is written as ``\\"``. Files are usually gzip-compressed; gzip cannot be
split, so parallelism comes from the number of files. Files are read line by line, so a file
of any size fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.operators.materialize import materialize

# The bronze log: the six export fields by position, with the message type as an integer.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("message_type", T.IntegerType()),
        T.StructField("charge_point_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("write_timestamp", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


#: A line ends at a line feed; a carriage return before it is not part of the line.
LINE_OPTIONS = {"lineSep": "\n"}


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """The messages in export lines (``file_name, line_no, line``) under the six-column schema.

    Line 1 of each file is its header, whatever it holds, and empty lines give no row. Any other
    line gives one: missing or empty fields are NULL, fields past the sixth are dropped and a
    message type that is not an integer is NULL while the rest of the row is kept.
    """
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in BRONZE_SCHEMA)
    fields = F.from_csv("line", schema, {"escape": "\\", "mode": "PERMISSIVE"})
    messages = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    return messages.select(fields.alias("m")).select(*[F.col("m")[c].alias(c) for c in BRONZE_SCHEMA.names])


# A quoted stretch: an opening quote, then escaped characters or anything but a quote, then
# the closing quote or the end of the line.
_QUOTED = r'"(?:[^"\\]|\\[\s\S])*+(?:"|\\?$)'
# The whole line is unquoted text and closed quoted stretches, then an unclosed one.
_OPEN_AT_END = r'^(?:[^"]|"(?:[^"\\]|\\[\s\S])*+")*+"(?:[^"\\]|\\[\s\S])*+\\?$'


def csv_field_count(line: Column) -> Column:
    """Number of fields in an export line: commas outside quotes, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def ends_inside_quote(line: Column) -> Column:
    """True when the line ends inside a quoted field that was never closed."""
    return line.rlike(_OPEN_AT_END)


def number_lines(text: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` (1-based) of text files as Spark reads them, batch or stream.

    Spark reads a file in one or more splits, each in file order within one task. A line's
    number is its place in its split, plus the lines of the file's earlier splits. The lines are
    stored once first, as another read could be cut into other splits.
    """
    read = materialize(
        text.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r$", "").alias("line"),
        )
    )
    splits = read.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file_name").orderBy("split")) - F.col("n")
    numbered = read.join(splits.withColumn("earlier", earlier), ["file_name", "split"])
    return numbered.select("file_name", (F.col("place") - F.col("first") + F.col("earlier") + 1).alias("line_no"), "line")


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every export file under ``location`` as ``file_name, line_no, line`` (1-based lines)."""
    return number_lines(spark.read.options(recursiveFileLookup=True, **LINE_OPTIONS).text(location))
