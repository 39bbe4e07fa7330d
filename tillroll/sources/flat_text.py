"""Read and write headerless delimited text: interaction counts, the catalog and table exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tillroll.functions.hashing import client_hash
from tillroll.functions.text import parse_integer_strict, trim_padding

# Field separators: five spaces for tables containing names, one for numeric tables.
WIDE_SEPARATOR = "     "
NARROW_SEPARATOR = " "


def read_lines(spark: SparkSession, folder: str, allow_crlf: bool = True) -> DataFrame:
    """Read the text files in ``folder`` into ``file`` and ``line`` columns.

    Lines end in LF, or also in CRLF if ``allow_crlf`` is set. Any other CR is preserved.
    """
    line = col("line")
    stripped = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return _scan(spark, folder).select(
        "file", (stripped if allow_crlf else line).alias("line")
    )


def read_ordered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file`` and ``line`` columns with a ``position`` key that sorts by file and line."""
    position = struct("file", "block", monotonically_increasing_id().alias("serial"))
    return _scan(spark, folder).select("file", position.alias("position"), "line")


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def parse_interactions(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``client item_id count`` lines.

    Adds ``well_formed``, ``client``, ``client_hash``, ``item_id`` and ``purchases``. A line is
    well-formed if its first three fields are 64-, 32- and 32-bit integers; extra fields are
    ignored. Malformed lines produce nulls, or fail the query if ``strict`` is set.
    """
    parsed = _with_parsed_fields(
        lines.withColumn("parts", split("line", NARROW_SEPARATOR, 4)),
        strict,
        client=parse_integer_strict(get("parts", 0), "bigint"),
        item_id=parse_integer_strict(get("parts", 1), "int").cast("bigint"),
        purchases=parse_integer_strict(get("parts", 2), "int").cast("bigint"),
    )
    return parsed.withColumn("client_hash", client_hash(col("client")))


def parse_item_names(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse catalog lines: a 32-bit ID, five spaces and a name that may contain the separator.

    Adds ``well_formed``, ``item_id`` and the trimmed ``name``. Lines with an invalid ID or an empty
    name produce nulls, or fail the query if ``strict`` is set.
    """
    name = trim_padding(get("parts", 1))
    return _with_parsed_fields(
        lines.withColumn("parts", split("line", WIDE_SEPARATOR, 2)),
        strict,
        item_id=parse_integer_strict(get("parts", 0), "int").cast("bigint"),
        name=when(name != "", name),
    )


def _with_parsed_fields(lines: DataFrame, strict: bool, **fields: Column) -> DataFrame:
    """Replace ``parts`` with ``well_formed`` and the parsed fields, all null if any is invalid."""
    # A single-row generator stops downstream filters from reparsing for every field they test.
    record = struct(*(value.alias(name) for name, value in fields.items()))
    parsed = lines.select("*", inline(array(record))).drop("parts")
    is_valid = expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))
    if strict:
        error_message = concat(lit("malformed line: "), "line")
        parsed = parsed.filter(assert_true(is_valid, error_message).isNull())
    return parsed.withColumns(
        {
            "well_formed": is_valid,
            **{name: when(is_valid, col(name)) for name in fields},
        }
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the text and source location of lines that failed to parse."""
    location_cols = [
        column for column in ("file", "line_no") if column in parsed.columns
    ]
    return parsed.filter(~col("well_formed")).select(*location_cols, "line")


def has_line_break(df: DataFrame) -> Column:
    """Check whether any string column contains a CR or LF, which would split the output line."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    concatenated = concat_ws("", *string_cols)
    return concatenated.contains("\n") | concatenated.contains("\r")


def write_table(
    df: DataFrame, folder: str, separator: str = WIDE_SEPARATOR
) -> DataFrame:
    """Write ``df`` as headerless text, overwriting existing output, and return the rejected rows.

    Values are not quoted, escaped or trimmed, and nulls are written as ``null``. The format cannot
    represent line breaks, so rows containing one are returned for the caller to quarantine.
    """
    fields = (coalesce(col(name).cast("string"), lit("null")) for name in df.columns)
    is_multiline = has_line_break(df)
    df.filter(~is_multiline).select(concat_ws(separator, *fields)).write.mode(
        "overwrite"
    ).text(folder)
    return df.filter(is_multiline)
