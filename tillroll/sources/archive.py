"""Restore files that were archived in a table, so that file-based jobs can run on them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    left,
    length,
    lit,
    regexp_replace,
    right,
    substring_index,
    when,
)

from tillroll.session import parallelism
from tillroll.workspace import new_temp_path


def restore_files(archive: DataFrame) -> str:
    """Write each ``(file_id, file_name, body)`` row as a file and return the new shared directory.

    Each path encodes the file's ID and name; :func:`with_file_id` extracts the ID. A trailing
    newline is added to any body that lacks one.
    """
    spark, body = archive.sparkSession, col("body")
    safe_name = right(regexp_replace("file_name", r"[^\w.-]", "_"), lit(100))
    partition_col = format_string("%d_%s", "file_id", safe_name).alias("entry")
    # Strip the trailing newline because the text writer appends its own.
    text = when(body.endswith("\n"), left(body, length(body) - 1)).otherwise(body)
    output_dir = new_temp_path(spark, "files")
    entries = archive.repartition(parallelism(spark), "file_id").select(
        partition_col, text
    )
    entries.write.partitionBy("entry").text(output_dir)
    return output_dir


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace ``file``, the path of a restored file, with its ``file_id`` in the archive."""
    file_id = substring_index(substring_index("file", "/entry=", -1), "_", 1).cast(
        "bigint"
    )
    return df.withColumn("file", file_id).withColumnRenamed("file", "file_id")


def restore_lines(archive: DataFrame, in_order: bool = True) -> str:
    """Write ``(line_no, line)`` rows as text files and return the new shared directory.

    Disable ``in_order`` to skip the sort when line order is irrelevant, as in count files.
    """
    output_dir = new_temp_path(archive.sparkSession, "lines")
    lines = archive.orderBy("line_no") if in_order else archive
    lines.select("line").write.text(output_dir)
    return output_dir
