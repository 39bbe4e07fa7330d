"""Streaming queries that run each job to completion over a replay of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.inputs import Inputs
from tillroll.sources.archive import with_file_id
from tillroll.streaming import clients, counts, ingest, sales, suggestions
from tillroll.streaming.replay import replay_files, replay_rows
from tillroll.workspace import new_temp_path

NUM_BATCHES = 3


def _replay_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return replay_rows(Inputs(spark, folder).tickets(), "loaded_at", NUM_BATCHES)


def _replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    return replay_rows(Inputs(spark, folder).requests(), "requested_at", NUM_BATCHES)


def stream_dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest dump files incrementally, appending their purchase lines."""
    input_dir = replay_files(Inputs(spark, folder).table("ticket_dump"), NUM_BATCHES)
    job = ingest.DumpIngest(spark, new_temp_path(spark, "dump-ingest"))
    return with_file_id(job.run(ingest.watch_dump(spark, input_dir)))


def stream_latest_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a stream with retries and revisions, keeping each ticket's latest version."""
    job = ingest.LatestTickets(spark, new_temp_path(spark, "latest-tickets"))
    return job.run(_replay_tickets(spark, folder))


def stream_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Update product statistics incrementally as tickets arrive."""
    job = sales.ItemStats(spark, new_temp_path(spark, "item-stats"))
    return job.run(_replay_tickets(spark, folder))


def stream_interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update training counts incrementally, retracting those of revised or voided tickets."""
    job = counts.InteractionCounts(spark, new_temp_path(spark, "counts"))
    return job.run(_replay_tickets(spark, folder))


def stream_hourly_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by mall and hour of sale, setting aside late and undated tickets."""
    job = sales.HourlyTakings(spark, new_temp_path(spark, "takings"))
    return job.run(_replay_tickets(spark, folder))


def stream_trailing_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top products of each trailing week, updating results when late tickets arrive."""
    job = sales.TrailingTopProducts(spark, new_temp_path(spark, "best-sellers"))
    return job.run(_replay_tickets(spark, folder))


def stream_client_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize incoming tickets into visits by client and mall."""
    job = clients.ClientVisits(spark, new_temp_path(spark, "visits"))
    return job.run(_replay_tickets(spark, folder))


def stream_request_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether a ticket from the same client arrived within a week of each request."""
    job = clients.RequestFollowUp(spark, new_temp_path(spark, "follow-up"))
    return job.run(_replay_requests(spark, folder), _replay_tickets(spark, folder))


def stream_serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Respond to each request with five named products or the reason it could not be served."""
    inputs = Inputs(spark, folder)
    output_path = new_temp_path(spark, "answers")
    job = suggestions.ServeRequests(
        spark, output_path, inputs.model(), inputs.catalog()
    )
    return job.run(_replay_requests(spark, folder))


def stream_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommendations published after fold-ins and a refit of the saved model."""
    inputs = Inputs(spark, folder)
    output_path = new_temp_path(spark, "model-refresh")
    job = suggestions.ModelRefresh(
        spark, output_path, inputs.model(), inputs.catalog(), refit_every=2
    )
    return job.run(_replay_tickets(spark, folder))
