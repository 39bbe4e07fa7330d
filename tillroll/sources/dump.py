"""Read raw ticket dumps: pretty-printed documents concatenated without commas.

A document starts at an unindented ``{`` or ``[{`` line and ends at an unindented ``}`` or ``}]``
line. It is JSON except for the wrappers that :func:`unwrap_literals` removes. It is corrupt
(flagged ``broken``) if it is not closed before the next one starts, is invalid JSON, or contains a
value of the wrong type.

Files are read line by line, so large files are splittable regardless of layout. Each task groups
the lines of its block into documents and parses them. Text is shuffled only for documents that are
not closed within their block.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    forall,
    lit,
    regexp_extract,
    row_number,
    shiftleft,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.json_text import (
    is_number_or_null,
    parse_json_strict,
    unwrap_literals,
)
from tillroll.functions.money import AMOUNT
from tillroll.schemas import ITEM_FIELDS
from tillroll.session import default_settings, get_small_file_defaults
from tillroll.workspace import stage

_DOC_START_PATTERN = r"\A\[?\{[ \r]*\z"
_DOC_END_PATTERN = r"\A\}\]?[ \r]*\z"

_TICKET_COLUMNS = ("ticket_id", "mall", "date_raw", "client", "items")

# A fragment is the portion of a document within one block. ``nth`` counts the block's opening
# lines. It is 0 for lines before the first, which may continue a document from an earlier block.
_FRAGMENT_SCHEMA = pa.schema(
    {
        "source": pa.int64(),
        "block": pa.int64(),
        "nth": pa.int64(),
        "file": pa.string(),
        "closed": pa.bool_(),
        "text": pa.binary(),
    }
)
_FRAGMENT_KEY = ["source", "block", "nth"]
_FRAGMENTS_PER_BATCH = 500

ItemFields = tuple[str, str, str]

# Adds columns parsed from fragment_to_json(). Must preserve ``text`` where that JSON is null.
Parser = Callable[[DataFrame], DataFrame]


def read_ticket_dump(
    spark: SparkSession,
    folder: str,
    item_fields: ItemFields = ITEM_FIELDS,
    multipart: bool = False,
) -> DataFrame:
    """Read the dump files under ``folder`` into one row per document.

    Columns: ``file``, ``doc_no`` (1-based within the file), ``broken``, the ticket's ``ticket_id``,
    ``mall``, ``date_raw``, ``client`` and ``items``, and ``text``. Ticket columns are null for
    corrupt documents, and ``text`` is null for valid ones. ``item_fields`` gives the source keys
    for an item's name, units and amount. See :func:`scan_lines` for ``multipart``.
    """
    return merge_document_parts(read_dump_parts(spark, folder, item_fields, multipart))


def read_dump_parts(
    spark: SparkSession,
    folder: str,
    item_fields: ItemFields = ITEM_FIELDS,
    multipart: bool = False,
) -> DataFrame:
    """Read a dump like :func:`read_ticket_dump`, but return one row per document part.

    See :func:`number_and_reassemble` for the additional ``closed`` and ``part`` columns.
    """
    with default_settings(spark, get_small_file_defaults(spark)):
        lines = scan_lines(spark.read, folder, multipart)
        fragments = stage(parse_lines(lines, item_fields), "dump")
    return assemble_documents(fragments, item_fields)


def merge_document_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per document. Text is concatenated only if ``text`` is read."""
    unclosed = (
        parts.where("NOT closed").groupBy("file", "doc_no").agg(_concat_text("part"))
    )
    closed = parts.where("closed").drop("closed", "part")
    return closed.unionByName(
        unclosed.withColumn("broken", lit(True)), allowMissingColumns=True
    )


def get_valid_tickets(documents: DataFrame) -> DataFrame:
    """Return the tickets from valid documents, with their file and position."""
    return documents.where(~col("broken")).select("file", "doc_no", *_TICKET_COLUMNS)


def broken_documents(documents: DataFrame) -> DataFrame:
    """Return the file, position and raw text of each corrupt document."""
    return documents.where("broken").select("file", "doc_no", "text")


def get_corrupt_parts(parts: DataFrame) -> DataFrame:
    """Return corrupt documents like :func:`broken_documents`, with one row per ``part``."""
    return parts.where("broken").select("file", "doc_no", "part", "text")


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, multipart: bool = False
) -> DataFrame:
    """Read lines with their ``source`` and ``block``. ``file`` is set only on opening lines.

    ``multipart`` treats the folder as a single dump, split at line boundaries into numbered files.
    """
    line = col("value")
    file = col("_metadata.file_path")
    block = col("_metadata.file_block_start")
    if multipart:
        part_number = regexp_extract("_metadata.file_name", "[0-9]+", 0).cast("bigint")
        file = lit(folder)
        block = shiftleft(part_number, 40) + block
    is_unindented = ~line.startswith(" ")
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        xxhash64(file).alias("source"),
        block.alias("block"),
        when(is_unindented & line.rlike(_DOC_START_PATTERN), file).alias("file"),
        (is_unindented & line.rlike(_DOC_END_PATTERN)).alias("closes"),
        line.cast("binary").alias("line"),
    )


def parse_lines(lines: DataFrame, item_fields: ItemFields = ITEM_FIELDS) -> DataFrame:
    """Parse scanned lines as tickets. Materialize the result before :func:`assemble_documents`."""
    return _parse_tickets(group_lines_into_fragments(lines), item_fields)


def assemble_documents(
    fragments: DataFrame, item_fields: ItemFields = ITEM_FIELDS
) -> DataFrame:
    """Assemble :func:`parse_lines` output into the rows returned by :func:`read_dump_parts`."""
    documents = number_and_reassemble(
        fragments, partial(_parse_tickets, item_fields=item_fields)
    )
    return documents.select(
        "file", "doc_no", "broken", *_TICKET_COLUMNS, "text", "closed", "part"
    )


def group_lines_into_fragments(lines: DataFrame) -> DataFrame:
    """Group lines into document fragments. Must be applied directly after :func:`scan_lines`."""
    fragments = lines.mapInArrow(
        _iter_fragment_batches, from_arrow_schema(_FRAGMENT_SCHEMA)
    )
    return fragments.withColumn("text", col("text").cast("string"))


def fragment_to_json() -> Column:
    """Return a fragment as plain JSON, or null if it lacks an opening or closing line."""
    return when(_is_complete_document(), unwrap_literals(btrim("text", lit("[] \r"))))


def number_and_reassemble(fragments: DataFrame, parser: Parser) -> DataFrame:
    """Assign ``doc_no``, then reassemble and reparse documents that span blocks.

    ``fragments`` must already be parsed and materialized. A document that is never ``closed`` can
    be as large as its file, so it keeps one row per block. Joining those rows with newlines in
    ``part`` order (1-based) gives its full text. All other documents have a single part.
    """
    if fragments.where("block > 0").isEmpty():
        return fragments.withColumns({"doc_no": col("nth"), "part": lit(1)})

    blocks = fragments.groupBy("source", "block").agg(F.max("nth").alias("own"))
    doc_offset = F.sum("own").over(Window.partitionBy("source").orderBy("block")) - col(
        "own"
    )
    blocks = stage(
        blocks.select("source", "block", doc_offset.alias("doc_no")), "blocks"
    )
    numbered = fragments.join(blocks, ["source", "block"])
    numbered = numbered.withColumn("doc_no", col("doc_no") + col("nth"))

    doc_window = Window.partitionBy("source", "doc_no")
    closing_block = F.min(when(col("closed"), col("block"))).over(doc_window)
    has_start = F.max("nth").over(doc_window) > 0
    # Window over metadata only, so no single task has to hold all of an unclosed document's text.
    part_metadata = numbered.where(~_is_complete_document()).select(
        *_FRAGMENT_KEY,
        "doc_no",
        F.max("file").over(doc_window).alias("file"),
        closing_block.isNotNull().alias("closed"),
        row_number().over(doc_window.orderBy("block")).alias("part"),
        (has_start & (col("block") <= coalesce(closing_block, "block"))).alias(
            "belongs"
        ),
    )
    part_metadata = stage(part_metadata.where("belongs").drop("belongs"), "places")
    parts = (
        fragments.where(~_is_complete_document())
        .drop("file", "closed")
        .join(part_metadata, _FRAGMENT_KEY)
    )
    reassembled = (
        parts.where("closed")
        .groupBy("source", "doc_no")
        .agg(
            *(F.max(name).alias(name) for name in ("block", "nth", "file", "closed")),
            _concat_text("block"),
        )
    )
    closed = numbered.where(_is_complete_document()).unionByName(
        stage(parser(reassembled), "mended")
    )
    return closed.withColumn("part", lit(1)).unionByName(parts.where("NOT closed"))


def _concat_text(order_col: str) -> Column:
    parts = array_sort(collect_list(struct(order_col, "text")))
    return array_join(parts["text"], "\n").alias("text")


def _is_complete_document() -> Column:
    return expr("nth > 0 AND closed")


def _iter_fragment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = groupby(
        chain.from_iterable(map(_iter_line_runs, batches)), itemgetter(0, 1)
    )
    fragments = (
        fragment
        for block_key, runs in blocks
        for fragment in _iter_block_fragments(*block_key, runs)
    )
    while chunk := list(islice(fragments, _FRAGMENTS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), _FRAGMENT_SCHEMA)


def _iter_line_runs(lines: pa.RecordBatch) -> Iterator[tuple]:
    """Concatenate a batch's consecutive lines into runs, split at document and block boundaries."""
    source, block, is_doc_end = (
        np.asarray(lines[name]) for name in ("source", "block", "closes")
    )
    is_doc_start = np.asarray(lines["file"].is_valid())
    is_boundary = (
        is_doc_start[1:]
        | is_doc_end[:-1]
        | (source[1:] != source[:-1])
        | (block[1:] != block[:-1])
    )
    offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines["line"]), b"\n")
    first_rows = lines.select(["source", "block", "file"]).take(offsets[:-1])
    columns = (*first_rows.columns, is_doc_end[offsets[1:] - 1], texts)
    return zip(*(np.asarray(column).tolist() for column in columns))


def _iter_block_fragments(
    source: int, block: int, runs: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the fragments in one block, skipping lines between documents."""
    doc_index = 0
    file = None
    texts = []
    is_open = block > 0
    for *_, start_file, is_doc_end, text in runs:
        if start_file:
            if texts:
                yield source, block, doc_index, file, not is_open, b"\n".join(texts)
            doc_index = doc_index + 1
            file = start_file
            texts = []
            is_open = True
        if is_open:
            texts.append(text)
            is_open = not is_doc_end
    if texts:
        yield source, block, doc_index, file, not is_open, b"\n".join(texts)


def _parse_tickets(fragments: DataFrame, item_fields: ItemFields) -> DataFrame:
    """Add the ``broken`` flag and ticket columns, keeping ``text`` only for flagged rows."""
    name_key, units_key, amount_key = item_fields
    keys = [key.replace("`", "``") for key in item_fields]
    # Read amounts as variants because Spark would coerce the string "1.50" to a decimal.
    document_schema = f"""struct<
        _id: string, mall: string, date: string, client: bigint,
        items: array<struct<`{keys[0]}`: string, `{keys[1]}`: bigint, `{keys[2]}`: variant>>>"""

    def normalize_item(item: Column) -> Column:
        values = (
            item[name_key],
            item[units_key],
            to_json(item[amount_key]).try_cast(AMOUNT),
        )
        fields = (value.alias(field) for value, field in zip(values, ITEM_FIELDS))
        return when(item.isNotNull(), struct(*fields))

    document = col("document")
    has_valid_amounts = forall(
        document["items"], lambda item: is_number_or_null(to_json(item[amount_key]))
    )
    ticket_cols = {
        "ticket_id": document["_id"],
        "mall": document["mall"],
        "date_raw": document["date"],
        "client": document["client"],
        "items": transform(document["items"], normalize_item),
    }
    return (
        fragments.withColumn(
            "document", parse_json_strict(fragment_to_json(), document_schema)
        )
        .withColumn("broken", document.isNull() | has_valid_amounts.eqNullSafe(False))
        .withColumns(
            {
                column: when(~col("broken"), value)
                for column, value in ticket_cols.items()
            }
        )
        .withColumn("text", when(col("broken"), col("text")))
        .drop("document")
    )
