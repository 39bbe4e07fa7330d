"""Builders for small test inputs. All card numbers, stores and products are synthetic."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas

NOON = dt.datetime(2016, 3, 1, 12, tzinfo=dt.UTC)
COUNTS_SCHEMA = "client bigint, item_id bigint, purchases bigint"
CATALOG_SCHEMA = "item_id bigint, name string"


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after 2016-03-01."""
    return NOON.date() + dt.timedelta(days=offset)


def minutes_after_noon(offset: float) -> dt.datetime:
    """Return the timestamp ``offset`` minutes after 2016-03-01 12:00 UTC."""
    return NOON + dt.timedelta(minutes=offset)


def format_pos_timestamp(timestamp: dt.datetime) -> str:
    """Format a timestamp as it appears in point-of-sale data."""
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "+0000")


def make_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples in column order, or dicts that may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(schema: str, records) -> DataFrame:
    """Build a DataFrame in the active session. See :func:`make_arrow_table` for record formats."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, records), schema
    )


def item(name, units=1, amount="1.00") -> dict:
    return {
        "name": name,
        "units": units,
        "amount": amount and Decimal(amount),
        "a_data": "x",
    }


def ticket(seq: int, *items, **overrides) -> dict:
    """Build a ticket record, by default for client 1 at mall 1, sold and loaded at ``NOON``."""
    defaults = {
        "ticket_id": str(seq),
        "mall": "1",
        "date_raw": format_pos_timestamp(NOON),
        "loaded_at": NOON,
    }
    return {**defaults, "seq": seq, "client": 1, "items": list(items), **overrides}


def tickets(*records: dict) -> DataFrame:
    return make_df(schemas.TICKETS_SCHEMA, records)


def line(
    name, units=1, amount="1.00", on=0, client=1, ticket_id="1", mall="1"
) -> tuple:
    return client, str(ticket_id), name, units, Decimal(amount), day(on), mall


def lines(*records: tuple) -> DataFrame:
    return make_df(schemas.PURCHASE_LINES_SCHEMA, records)


def clients(*client_ids) -> DataFrame:
    return make_df("client bigint", [(client_id,) for client_id in client_ids])


def dump_document(record: dict) -> str:
    """Serialize a ticket in the raw export format."""
    items = ",\n".join(f"""        {{
            "a_data" : "x",
            "DtoMV" : NumberInt(0),
            "name" : {json.dumps(entry["name"])},
            "units" : NumberInt({entry["units"]}),
            "amount" : {entry["amount"]}
        }}""" for entry in record["items"])
    client = "null" if record["client"] is None else f"NumberLong({record['client']})"
    return f"""{{
    "_id" : NumberInt({record["ticket_id"]}),
    "mall" : NumberInt({record["mall"]}),
    "date" : ISODate("{record["date_raw"]}"),
    "items" : [
{items}
    ],
    "client" : {client}
}}
"""


def write_files(output_dir: Path, **files: str) -> str:
    """Write each ``filename=content`` pair, preserving line endings, and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def read_text(output_dir: str) -> list[str]:
    """Read the lines of a Spark text output directory in part-file order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return "".join(path.read_bytes().decode() for path in part_files).split("\n")[:-1]
