"""Jobs that process raw dump files, including the end-to-end recommendation pipeline.

Every write overwrites the existing table, so an interrupted job can safely be rerun.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, lit

from tillroll.functions.dates import DateLike, DayWindow
from tillroll.functions.money import rounded_price
from tillroll.models.factors import Settings
from tillroll.operators import cleaning, interactions
from tillroll.operators.catalog import build_product_catalog
from tillroll.operators.clients import get_hashed_clients, unknown_clients
from tillroll.operators.lines import build_purchase_lines
from tillroll.operators.ranking import DEFAULT_TOP_K, validate_top_k
from tillroll.operators.sales import item_stats, join_item_stats
from tillroll.plans.exports import export_tables, publish_sales_report
from tillroll.plans.imports import (
    load_catalog,
    load_counts,
    load_documents,
    load_json_tickets,
)
from tillroll.plans.model_jobs import fit_and_suggest
from tillroll.schemas import LINE_COLUMNS, NARROW_LINE_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources import dump, fields, ticket_json
from tillroll.workspace import save, short_lived_stages


@dataclass(frozen=True)
class DumpSource:
    """Location and read options for a dump.

    ``item_fields`` specifies the keys for an item's name, units and amount; they are inferred if
    omitted. ``json_arrays`` reads each file as a plain JSON array, and ``in_parts`` treats the
    files as numbered parts of a single file. ``fill_clients`` forward-fills anonymous tickets
    with the last known client instead of dropping them.
    """

    folder: str
    item_fields: dump.ItemFields | None = None
    json_arrays: bool = False
    fill_clients: bool = False
    in_parts: bool = False


@dataclass(frozen=True)
class DerivedTables:
    """Tables written by :func:`preprocess_dump`, each to a directory named after its field."""

    clients: DataFrame
    lines: DataFrame
    narrow_lines: DataFrame
    catalog: DataFrame
    ticket_items: DataFrame
    encoded_items: DataFrame
    interactions: DataFrame
    item_stats: DataFrame

    def for_text(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, plus the projections flat-file consumers expect."""
        price = rounded_price(col("amount"), col("units"), places=6).alias("price")
        return vars(self) | {
            "prices": self.lines.select("name", price),
            "item_names": self.catalog.drop("avg_price"),
            "item_sales": self.item_stats.drop("times_purchased"),
        }


@dataclass(frozen=True)
class RunResult:
    """Outputs written by :func:`dump_to_recommendations`."""

    tables: DerivedTables
    report: DataFrame
    suggestions: DataFrame
    unknown_clients: DataFrame

    def overview(self) -> DataFrame:
        """Union the rankings and recommendations, with a 1-based ``place`` within each list."""
        rankings = self.report.filter("section != 'total'")
        section_starts = rankings.groupBy("section").agg(
            F.min("line_no").alias("first")
        )
        suggestions = self.suggestions.withColumns(
            {"section": lit("suggestion"), "place": col("rank")}
        )
        return (
            rankings.join(broadcast(section_starts), "section")
            .withColumn("place", col("line_no") - col("first") + 1)
            .unionByName(suggestions, allowMissingColumns=True)
            .select(
                "section",
                "client",
                "place",
                "rank",
                "name",
                "metric",
                "share_pct",
                "score",
            )
        )


def _load_tickets(spark: SparkSession, source: DumpSource, output: str) -> DataFrame:
    if source.json_arrays:
        tickets = load_json_tickets(spark, source.folder, output, source.item_fields)
    else:
        documents = load_documents(
            spark, source.folder, output, source.item_fields, source.in_parts
        )
        tickets = dump.get_valid_tickets(documents)
    if source.fill_clients:
        tickets = cleaning.fill_missing_clients(tickets, order=("file", "doc_no"))
    return tickets


def _load_clean_tickets(
    spark: SparkSession, source: DumpSource, output: str, window: DayWindow
) -> DataFrame:
    return cleaning.clean_tickets(_load_tickets(spark, source, output), window)


@short_lived_stages()
def profile_dump(spark: SparkSession, source: DumpSource, output: str) -> DataFrame:
    """Write and return a dump's ``fields`` and their roles; also write the ``unreadable`` count."""
    profile = fields.profile_dump(spark, source.folder, source.in_parts)
    save(profile.unreadable.agg(count("*").alias("documents")), f"{output}/unreadable")
    return save(profile.with_roles(), f"{output}/fields")


@short_lived_stages()
def filled_item_stats(
    spark: SparkSession, source: DumpSource, output: str
) -> DataFrame:
    """Write and read back product statistics for all dates, forward-filling missing clients.

    ``buyers`` and ``filled_lines`` show how much each product's statistics rely on imputed clients.
    """
    tickets = _load_tickets(spark, replace(source, fill_clients=True), output)
    lines = save(
        build_purchase_lines(tickets).select(*NARROW_LINE_COLUMNS, "filled"),
        f"{output}/lines",
    )
    buyer_stats = lines.groupBy("name").agg(
        count_distinct("client").alias("buyers"),
        count_if("filled").alias("filled_lines"),
    )
    stats = item_stats(lines)
    joined = stats.join(buyer_stats, "name").select(
        *stats.columns, "buyers", "filled_lines"
    )
    return save(joined, f"{output}/item_stats")


@short_lived_stages()
def dump_to_clean_json(
    spark: SparkSession, source: DumpSource, output: str, end: DateLike, days: int
) -> DataFrame:
    """Write the cleaned tickets in the date window as valid JSON and read them back."""
    window = DayWindow.ending(end, days)
    ticket_json.write_clean_json(
        _load_clean_tickets(spark, source, output, window), f"{output}/tickets"
    )
    return ticket_json.read_clean_json(spark, f"{output}/tickets")


@short_lived_stages()
def preprocess_dump(
    spark: SparkSession, source: DumpSource, output: str, end: DateLike, days: int
) -> DerivedTables:
    """Write and read back all derived tables for the ``days`` days ending on ``end``.

    Each table is built from materialized upstream tables to avoid recomputation.
    """
    tickets = _load_clean_tickets(spark, source, output, DayWindow.ending(end, days))

    def write(**tables: DataFrame) -> list[DataFrame]:
        write_tasks = (
            partial(save, table, f"{output}/{name}") for name, table in tables.items()
        )
        return run_concurrently(spark, *write_tasks)

    clients, lines = write(
        clients=get_hashed_clients(tickets),
        lines=build_purchase_lines(tickets).select(*LINE_COLUMNS),
    )
    narrow_lines, catalog, ticket_items = write(
        narrow_lines=lines.select(*NARROW_LINE_COLUMNS),
        catalog=build_product_catalog(lines),
        ticket_items=interactions.ticket_items(lines),
    )
    [encoded] = write(encoded_items=interactions.encode_items(ticket_items, catalog))
    counts, stats = write(
        interactions=interactions.interactions(encoded),
        item_stats=join_item_stats(
            catalog, encoded, encoded.withColumn("purchases", lit(1))
        ),
    )
    return DerivedTables(
        clients, lines, narrow_lines, catalog, ticket_items, encoded, counts, stats
    )


@short_lived_stages()
def dump_to_recommendations(
    spark: SparkSession,
    source: DumpSource,
    output: str,
    end: DateLike,
    days: int,
    asking: DataFrame,
    k: int = DEFAULT_TOP_K,
    settings: Settings = Settings(),
    through_text: bool = False,
) -> RunResult:
    """Build the derived tables, sales report and top ``k`` products per client in ``asking``.

    The report is independent of ``asking``. Clients with no tickets in the window are listed in
    ``unknown_clients``; those with tickets but no valid lines are known but get no recommendations.
    ``through_text`` trains on counts and names round-tripped via :func:`suggest_through_text`.
    """
    validate_top_k(k)
    tables = preprocess_dump(spark, source, output, end, days)
    suggest_directly = partial(fit_and_suggest, tables.interactions, tables.catalog)
    suggest = (
        partial(suggest_through_text, tables) if through_text else suggest_directly
    )
    results = run_concurrently(
        spark,
        lambda: publish_sales_report(tables.item_stats, output, k),
        lambda: suggest(asking, output, k, settings),
        lambda: save(
            unknown_clients(asking, tables.clients), f"{output}/unknown_clients"
        ),
    )
    return RunResult(tables, *results)


@short_lived_stages()
def suggest_through_text(
    tables: DerivedTables,
    asking: DataFrame,
    output: str,
    k: int = DEFAULT_TOP_K,
    settings: Settings = Settings(),
) -> DataFrame:
    """Export all tables to ``<output>/text`` and recommend from the reloaded counts and names.

    The round trip verifies that the exported files are usable for downstream training.
    """
    spark = asking.sparkSession
    text_dir = f"{output}/text"
    export_tables(tables.for_text(), text_dir)
    counts, item_names = run_concurrently(
        spark,
        lambda: load_counts(spark, f"{text_dir}/interactions", output),
        lambda: load_catalog(spark, f"{text_dir}/item_names", output),
    )
    return fit_and_suggest(counts, item_names, asking, output, k, settings)
