"""Header CSV sources and sinks with string values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.sources.records import read_records, split_fields


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV: values kept exactly (no trimming), '' for empty, quotes doubled."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with names from the header and every value as a string ('' for empty).

    Every file begins with the header. A large file is read by several tasks, also if quoted
    values hold line breaks. Blank lines are no rows.
    """
    header = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
    names = header.csv(path).columns
    records = read_records(spark, path).filter((F.col("line_no") > 1) & (F.col("line") != ""))
    fields = records.select(split_fields(F.col("line")).alias("fields"))
    return fields.select(*[F.coalesce(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)])
