"""CSV records of text files, also where a quoted field holds line breaks.

Spark reads a large file in several blocks, line by line. Whether a line begins inside quotes depends
on every quote before it in the file. Each block therefore counts its lines and quotes first; running
totals over the blocks (one row each) then tell every block where it starts, and the lines of a
record find each other even across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One field, preceded by the comma that opens it: a quoted field (doubled
# quotes allowed inside) that ends at a comma or the line's end, or a run of
# non-comma characters.  Possessive repeats keep long fields off the stack.  The line is
# prefixed with a comma so that every field, even an empty first one, is a
# non-empty match.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'

BEFORE = (Window.unboundedPreceding, -1)


def _unquote(x: Column) -> Column:
    inner = F.substring(x, F.lit(2), F.length(x) - 2)
    return F.when(
        (F.length(x) >= 2) & x.startswith(F.lit('"')) & x.endswith(F.lit('"')),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(x)


def split_fields(line: Column) -> Column:
    """Array of unquoted field texts of one CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def _total_before(value: Column, window) -> Column:
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of text files as ``path``, ``block``, ``at`` (their order in the block) and ``line``."""
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))


def read_records(spark: SparkSession, paths: list[str] | str, quoted_breaks: bool = True) -> DataFrame:
    """The records of CSV files: ``path``, ``line_no`` of a record's first line (from 1 on), and ``line``.

    A record ends at a line feed outside double quotes; a carriage return before it is dropped. With
    ``quoted_breaks`` off, every line is a record. A quote that is never closed takes the rest of its
    file with it.
    """
    in_block = Window.partitionBy("path", "block").orderBy("at")
    n_quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    open_ = F.pmod(_total_before(n_quotes, in_block.rowsBetween(*BEFORE)), F.lit(2)) if quoted_breaks else F.lit(0)
    lines = read_lines(spark, paths).withColumn("open", open_).withColumn("no", F.row_number().over(in_block))

    # A block that starts inside quotes has its records begin where it counted an odd number of quotes.
    blocks = lines.groupBy("path", "block").agg(
        F.count("*").alias("lines"), F.sum(n_quotes).alias("quotes"),
        F.sum(1 - F.col("open")).alias("even"), F.sum("open").alias("odd"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(*BEFORE)
    inside = F.pmod(_total_before(F.col("quotes"), earlier), F.lit(2)) if quoted_breaks else F.lit(0)
    starts = blocks.withColumn("inside", inside).select(
        "path", "block", "inside", _total_before(F.col("lines"), earlier).alias("lines_before"),
        _total_before(F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd")), earlier).alias("records_before"))

    begins = (F.col("open") == F.col("inside")).cast("long")
    numbered = lines.join(starts, ["path", "block"]).select(
        "path", (F.col("lines_before") + F.col("no")).cast("int").alias("line_no"), "line",
        (F.col("records_before") + F.sum(begins).over(in_block.rowsBetween(Window.unboundedPreceding, 0))).alias("record"))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    records = numbered.groupBy("path", "record").agg(F.min("line_no").alias("line_no"), parts.alias("parts"))
    return records.select("path", "line_no", F.regexp_replace(F.array_join("parts.line", "\n"), r"\r\z", "").alias("line"))
