"""Input table schemas, defined as Spark DDL strings."""

ITEM_FIELDS = ("name", "units", "amount")

TICKETS_SCHEMA = """
    ticket_id string, mall string, date_raw string, client bigint,
    items array<struct<
        name: string, units: bigint, amount: decimal(18,2),
        a_data: string, n_a_data: int, dtomv: int>>,
    seq bigint, loaded_at timestamp
"""

PURCHASE_LINES_SCHEMA = """
    client bigint, ticket_id string, name string, units bigint, amount decimal(18,2),
    purchase_date date, mall string
"""
NARROW_LINE_COLUMNS = ("client", "ticket_id", "name", "units", "amount")
LINE_COLUMNS = (*NARROW_LINE_COLUMNS, "purchase_date", "mall")

REQUESTS_SCHEMA = """
    request_id bigint, requested_at timestamp, client bigint, end_date string, window_days int
"""

ARCHIVED_FILES_SCHEMA = "file_id bigint, file_name string, body string"
ARCHIVED_LINES_SCHEMA = "line_no bigint, line string"

CLIENT_VECTORS_SCHEMA = "client bigint, features array<float>"
PRODUCT_VECTORS_SCHEMA = "item_id bigint, features array<float>"

TABLE_SCHEMAS = {
    "ticket_dump": ARCHIVED_FILES_SCHEMA,
    "ticket_json": ARCHIVED_FILES_SCHEMA,
    "tickets": TICKETS_SCHEMA,
    "purchase_history": PURCHASE_LINES_SCHEMA,
    "interaction_text": ARCHIVED_LINES_SCHEMA,
    "item_name_text": ARCHIVED_LINES_SCHEMA,
    "client_factors": CLIENT_VECTORS_SCHEMA,
    "product_factors": PRODUCT_VECTORS_SCHEMA,
    "run_requests": REQUESTS_SCHEMA,
    "long_dump": "piece_no bigint, text string",
}
