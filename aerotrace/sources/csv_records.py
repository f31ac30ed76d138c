"""Records of large CSV files whose quoted fields may hold line breaks.

Such a file cannot be cut at any line break, as a quoted one does not end a
record. It is therefore read as plain lines, by as many tasks as Spark cuts it
into pieces, and the quotes are counted: a line that follows an odd number of
quotes continues the record before it. A piece only has to know whether the
pieces before it left a quote open and where that record began, which takes one
short row a piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.storage import stored


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """file, piece, at, value: ``at`` is unique and rises with the place in a piece.

    Written down once, so that all later steps see the same pieces.
    """
    return stored(spark.read.text(path, lineSep="\n")
                  .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
                          F.monotonically_increasing_id().alias("at"), "value"), "csv-lines")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """file, first, record: the text of every record, ``first`` for the first one of a file.

    Lines end with LF or CRLF; either is kept within quotes. Blank lines between
    records are left out. A quote that is never closed takes in the rest of its file.
    """
    in_piece = Window.partitionBy("file", "piece").orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    so_far = F.sum(quotes).over(in_piece)
    lines = (_lines(spark, path)
             .select("*", (so_far % 2).alias("odd_after"), ((so_far - quotes) % 2).alias("odd"),
                     F.row_number().over(in_piece).alias("turn")))

    # Where the last record of a piece begins depends on whether the piece starts within quotes.
    pieces = lines.groupBy("file", "piece").agg(
        F.max_by("odd_after", "at").alias("turns"),
        F.max(F.when(F.col("odd") == 0, F.col("at"))).alias("last_outside"),
        F.max(F.when(F.col("odd") == 1, F.col("at"))).alias("last_within"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    opened = pieces.withColumn("open", F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2)
    last = F.when(F.col("open") == 0, F.col("last_outside")).otherwise(F.col("last_within"))
    opened = (opened.withColumn("last", last)
              .select("file", "piece", "open", F.last("last", ignorenulls=True).over(earlier).alias("carried")))

    begins = F.col("odd") == F.col("open")
    since = F.last(F.when(begins, F.col("at")), ignorenulls=True).over(in_piece)
    placed = (lines.join(opened, ["file", "piece"])
              .select("file", "piece", "at", "value", begins.alias("begins"),
                      (F.col("odd_after") == F.col("open")).alias("ends"), F.coalesce(since, "carried").alias("begin"),
                      ((F.col("piece") == 0) & (F.col("turn") == 1)).alias("first")))
    whole = F.col("begins") & F.col("ends")
    joined = (placed.where(~whole).groupBy("file", "begin")
              .agg(F.max("first").alias("first"),
                   F.array_sort(F.collect_list(F.struct("piece", "at", "value"))).alias("parts"))
              .select("file", "first", F.array_join("parts.value", "\n").alias("value")))
    return (placed.where(whole).select("file", "first", "value").unionByName(joined)
            .select("file", "first", F.regexp_replace("value", r"\r\z", "").alias("record"))
            .where(F.col("first") | (F.col("record") != "")))
