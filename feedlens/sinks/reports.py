"""Write reports as text files of at most 10,000 characters.

Each report has one folder, `<folder>/kind=<kind>/key=<key>`, whose files hold its
pieces in the order of their names. Pieces are dealt out by ranges, so a report with very
many of them is written by several tasks.

Creating files takes most of the time when accounts are many and their reports short. Such
reports can be packed: one Parquet table, `<folder>/packed`, holds the pieces of all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.reports import report_pieces
from feedlens.sources.tables import if_present

# Spark's file names: the number of the task, and that of the file within the task.
FILE_NUMBERS = r"part-(\d+)-.*c(\d+)\.txt$"


def write_reports(reports: dict[str, tuple[DataFrame, str]], folder: str, packed: bool = False) -> DataFrame:
    """`reports` maps a kind ('account', 'brand') to (frame, key column). With `packed`
    they go into one table instead of files of their own.
    Returns (kind, key, piece, chars) read back from the files; `piece` sorts in
    the order of the report."""
    for kind, (df, key) in reports.items():
        # A key that cannot be null: for others Spark sorts anew and would mix up the pieces.
        pieces = report_pieces(df, key).select("text", F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), "piece")
        if packed:
            pieces.repartitionByRange("key", "piece").sortWithinPartitions("key", "piece").write.parquet(f"{folder}/packed/kind={kind}")
            continue
        # A stated number of tasks, as Spark would join small ranges and leave all files to one task.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = pieces.repartitionByRange(tasks, "key", "piece").sortWithinPartitions("key", "piece").select("text", "key")
        ordered.write.partitionBy("key").option("maxRecordsPerFile", 1).option("lineSep", "\n").text(f"{folder}/kind={kind}")
    return read_reports(df.sparkSession, folder).select("kind", "key", "piece", F.length("text").alias("chars"))


def read_reports(spark, folder: str) -> DataFrame:
    """The pieces of written reports, packed or not: kind, key, piece, text."""
    table = if_present(lambda: spark.read.schema("kind string, key string, piece string, text string").parquet(f"{folder}/packed"))
    if table is not None:
        return table.select("kind", "key", "piece", "text")
    names = "value string, kind string, key string"  # declared, so the name 007 stays as it is
    files = spark.read.schema(names).text(folder, wholetext=True).withColumn("_file", F.input_file_name())
    numbers = [F.regexp_extract("_file", FILE_NUMBERS, i).cast("int") for i in (1, 2)]
    return files.select("kind", "key", F.format_string("%06d-%09d", *numbers).alias("piece"), F.regexp_replace("value", "\n$", "").alias("text"))
