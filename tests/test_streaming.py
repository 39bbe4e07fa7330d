"""Streaming jobs must produce correct output when interrupted mid-batch and restarted."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.building import (
    CATALOG_SCHEMA,
    make_arrow_table,
    day,
    dump_document,
    make_df,
    item,
    minutes_after_noon,
    ticket,
    tickets,
    write_files,
    format_pos_timestamp,
)
from tests.comparing import to_multiset, rows
from tests.executions import rows_made
from tests.stopping import stopped_before_commit
from tillroll import cli, schemas
from tillroll.models.factors import FactorModel, Settings
from tillroll.session import default_settings
from tillroll.streaming import clients, counts, ingest, sales, suggestions
from tillroll.streaming.replay import replay_rows
from tillroll.streaming.runner import Feed

HOUR, WEEK = 60, 7 * 24 * 60


@pytest.fixture
def feed(spark, tmp_path_factory):
    """Return a factory for streams that deliver each list of records as one micro-batch."""

    def make_stream(*batches, schema=schemas.TICKETS_SCHEMA):
        input_dir = tmp_path_factory.mktemp("feed")
        for batch_number, records in enumerate(batches, 1):
            pq.write_table(
                make_arrow_table(schema, records), input_dir / f"{batch_number}.parquet"
            )
            os.utime(
                input_dir / f"{batch_number}.parquet", (batch_number, batch_number)
            )
        return Feed(str(input_dir), files_per_batch=1).parquet(spark, schema)

    return make_stream


def run_with_restart(job, table, *streams):
    with stopped_before_commit(table, 2):
        job.run(*streams)
    return job.run(*streams)


def make_sale(seq, sold_minute, loaded_minute, **overrides):
    timestamps = {
        "date_raw": format_pos_timestamp(minutes_after_noon(sold_minute)),
        "loaded_at": minutes_after_noon(loaded_minute),
    }
    return ticket(seq, item("A"), None, item("None", 0), **timestamps | overrides)


def test_unclosed_document_is_rejected_with_full_text(spark, tmp_path, output):
    # Synthetic document that spans many file splits and has no closing brace.
    unclosed_doc = "{\n" + "\n".join(f'    "line" : {n},' for n in range(300))
    dump_dir = write_files(tmp_path / "dump", a=unclosed_doc)
    job = ingest.DumpIngest(spark, output)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        job.run(ingest.watch_dump(spark, Feed(dump_dir, 1)))
    parts = job.rejects.read().orderBy("part").collect()
    assert len(parts) > 2 and "\n".join(row.text for row in parts) == unclosed_doc


def test_dump_files_are_ingested_exactly_once(spark, tmp_path, output):
    valid_doc, undated_doc = (
        dump_document(ticket(1, item("A,B"), date_raw=date_raw))
        for date_raw in (day(0), "")
    )
    # The last document of the first file is deliberately truncated.
    dump_dir = write_files(
        tmp_path / "dump", a=valid_doc + undated_doc + "{\n", b=valid_doc
    )
    job = ingest.DumpIngest(spark, output)
    stream = ingest.watch_dump(spark, Feed(dump_dir, 1))
    assert rows(run_with_restart(job, job.rejects, stream), "name") == to_multiset(
        *[("A.B",)] * 2
    )
    assert rows(job.rejects.read(), "doc_no", "reason") == to_multiset(
        (2, "undated"), (3, "broken")
    )

    write_files(tmp_path / "dump", copied_with_its_old_time=valid_doc)
    os.utime(tmp_path / "dump" / "copied_with_its_old_time", (1, 1))
    cli.main(["watch-dump", "--dump", dump_dir, "--output", output])
    assert job.read().count() == 3


def test_older_version_never_overwrites_newer_version(spark, feed, output):
    voided_ticket = ticket(5, items=None, ticket_id="t", client=None)
    stream = feed(
        [voided_ticket],
        [ticket(2, item("A"), ticket_id="t"), voided_ticket],
        [make_sale(7, 0, 0)],
    )
    job = ingest.LatestTickets(spark, output)
    result_df = run_with_restart(job, job.table, stream).drop("mall", "date_raw")
    assert rows(result_df) == to_multiset(("t", 5, None, 0, 0, 2), ("7", 7, 1, 3, 2, 1))


def test_item_stats_deduplicate_retries_but_count_resent_tickets(spark, feed, output):
    original = ticket(1, item("A", 2, "1.00"), item("A", 1, "2.00"))
    stream = feed(
        [original],
        [original, original | {"seq": 2}],
        [original, ticket(3, item("A", -1, "-5.00"))],
    )
    job = sales.ItemStats(spark, output)
    assert rows(run_with_restart(job, job.table, stream)) == to_multiset(
        ("A", 2.0, 5, 1, 2)
    )


def test_item_stats_keep_one_state_row_for_repeatedly_resent_ticket(
    spark, feed, output
):
    resent_tickets = [
        ticket(n, item("A"), item("BC"[n % 2]), ticket_id="hot") for n in range(300)
    ]
    job = sales.ItemStats(spark, output)
    result_df = job.run(
        feed(resent_tickets[:1] * 1000, resent_tickets[:200], resent_tickets)
    )
    assert rows(result_df, "name", "units", "times_purchased") == to_multiset(
        ("A", 300, 1), ("B", 150, 1), ("C", 150, 1)
    )
    assert job.tickets.read().count() == 1


def test_interaction_counts_retract_superseded_versions(spark, feed, output):
    stream = feed(
        [
            ticket(1, item("A"), item("B")),
            ticket(2, item("A"), item("A")),
            ticket(3, item("C")),
        ],
        [ticket(8, item("A"), ticket_id="1", client=2), ticket(9, ticket_id="3")],
        [
            ticket(4, item("LATE AND OLD"), ticket_id="3"),
            ticket(2, item("A"), item("A")),
        ],
    )
    job = counts.InteractionCounts(spark, output)
    assert rows(run_with_restart(job, job.tickets, stream)) == to_multiset(
        (1, "A", 1), (2, "A", 1)
    )


def test_hourly_takings_evaluate_lateness_per_ticket(spark, feed, output):
    future_sale = make_sale(2, 9000 * HOUR, 1, mall=None, client=None)
    stream = feed(
        [make_sale(1, 0, 1), future_sale],
        [
            future_sale,
            make_sale(3, 59, 59 + 48 * HOUR),
            make_sale(4, 58, 59 + 48 * HOUR),
        ],
        [make_sale(5, 0, 50 * HOUR, date_raw="2016-03-03")],
    )
    job = sales.HourlyTakings(spark, output)
    assert rows(run_with_restart(job, job.set_aside, stream)) == to_multiset(
        ("1", minutes_after_noon(0), 2, 4),
        (None, minutes_after_noon(9000 * HOUR), 1, 2),
    )
    assert rows(job.set_aside.read(), "seq", "reason") == to_multiset(
        (4, "late"), (5, "undated")
    )


@pytest.mark.parametrize("kind", [sales.HourlyTakings, clients.ClientVisits])
def test_week_late_file_is_counted_once_across_restart(spark, feed, output, kind):
    delayed_sale = make_sale(3, 0, 0)
    stream = feed(
        [make_sale(1, WEEK, WEEK)],
        [make_sale(2, WEEK, WEEK)],
        [delayed_sale],
        [delayed_sale],
    )
    job = kind(spark, output)
    with stopped_before_commit(job.table, 3):
        job.run(stream)
    assert rows(kind(spark, output).run(stream), "ticket_count") == to_multiset(
        (2,), (1,)
    )


def test_late_ticket_updates_windows_containing_its_date(spark, feed, output):
    def make_ticket(seq, day_offset, name, units):
        return ticket(seq, item(name, units), date_raw=str(day(day_offset)))

    first_batch = [
        make_ticket(1, 0, "A", 4),
        make_ticket(2, 9, "A", 3),
        make_ticket(3, 10, "A", 1),
    ]
    stream = feed(first_batch, [first_batch[0], make_ticket(4, 3, "B", 4)])
    job = sales.TrailingTopProducts(spark, output, k=1)
    assert rows(
        run_with_restart(job, job.rankings, stream), "end_date", "name", "units"
    ) == to_multiset(
        (day(0), "A", 4),
        (day(3), "A", 4),
        (day(3), "B", 4),
        (day(9), "B", 4),
        (day(10), "A", 4),
    )


def test_late_ticket_merges_two_visits(spark, feed, output):
    stream = feed(
        [
            make_sale(1, 0, 0),
            make_sale(2, 60, 60),
            make_sale(3, 90.5, 91),
            make_sale(4, 0, 91, mall=None),
        ],
        [make_sale(3, 90.5, 91), make_sale(5, 30, 200)],
        [make_sale(6, -10, 300), make_sale(7, 75, 60 * HOUR)],
    )
    job = clients.ClientVisits(spark, output)
    assert rows(
        run_with_restart(job, job.table, stream).drop("client", "mall")
    ) == to_multiset(
        (minutes_after_noon(-10), minutes_after_noon(60), 4, 8),
        (minutes_after_noon(90.5), minutes_after_noon(90.5), 1, 2),
    )


def test_follow_up_handles_lag_in_either_stream(spark, feed, output):
    request_stream = feed(
        [
            (1, minutes_after_noon(0), 1),
            (2, minutes_after_noon(0), 2),
            (3, minutes_after_noon(0), None),
            (4, minutes_after_noon(0), 3),
        ],
        [(5, minutes_after_noon(4), 1), (6, minutes_after_noon(5), 1)],
        [(7, minutes_after_noon(3 * WEEK), 1)],
        schema=schemas.REQUESTS_SCHEMA,
    )
    ticket_stream = feed(
        [make_sale(1, 0, 0), make_sale(4, 0, 5), make_sale(5, 0, 5, client=None)],
        [make_sale(3, 0, 5), make_sale(6, 0, 500)],
        [make_sale(7, 0, WEEK, client=2), make_sale(8, 0, WEEK + 0.001, client=3)],
    )
    job = clients.RequestFollowUp(spark, output)
    assert rows(
        run_with_restart(job, job.outcomes, request_stream, ticket_stream)
    ) == to_multiset(
        (1, True, "3", minutes_after_noon(5)),
        (2, True, "7", minutes_after_noon(WEEK)),
        (5, True, "3", minutes_after_noon(5)),
        (6, True, "6", minutes_after_noon(500)),
        *((request_id, False, None, None) for request_id in (3, 4, 7)),
    )


@pytest.fixture
def saved(spark):
    model = FactorModel.from_tables(
        make_df(
            schemas.CLIENT_VECTORS_SCHEMA,
            [(1, [1.0, 0.5]), (2, [1.0]), (9, [0.0, 1.0])],
        ),
        make_df(
            schemas.PRODUCT_VECTORS_SCHEMA,
            [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [9.0, 9.0])],
        ),
        Settings(factors=2, iterations=3),
    )
    return model, make_df(CATALOG_SCHEMA, [(1, "A"), (2, "B")])


def test_requests_are_served_exactly_once(spark, feed, saved, output):
    requests = [
        (n, minutes_after_noon(n), client) for n, client in enumerate([1, None, 1, 2])
    ]
    job = suggestions.ServeRequests(spark, output, *saved)
    stream = feed(requests[:2], requests[2:], schema=schemas.REQUESTS_SCHEMA)
    assert rows(run_with_restart(job, job.answers, stream)) == to_multiset(
        *((request_id, 1, "ok", 1, "A", 1.0) for request_id in (0, 2)),
        *((request_id, 2, "ok", 2, "B", 0.5) for request_id in (0, 2)),
        *((request_id, 0, "unknown_client", None, None, None) for request_id in (1, 3)),
    )


def test_model_refresh_updates_recommendations_from_new_tickets(
    spark, feed, saved, output
):
    stream = feed(
        [ticket(1, item("A"), item("NEW")), ticket(2, item("B"), client=4)],
        [ticket(3, item("B"), client=5), ticket(4, ticket_id="2")],
        [ticket(5, item("B"), item("NEWER"), client=5), ticket(6, item("A"), client=6)],
    )
    job = suggestions.ModelRefresh(spark, output, *saved, refit_every=2, k=1)
    result_df = run_with_restart(job, job.suggestions, stream)

    assert rows(result_df, "client", "version") == to_multiset((1, 2), (5, 3), (6, 3))
    assert rows(job.catalog.read()) == to_multiset(
        (1, "A"), (2, "B"), (4, "NEW"), (5, "NEWER")
    )
    client_vectors = dict(job.model().clients.collect())
    product_vectors = dict(job.model().products.collect())
    assert set(client_vectors) == {1, 5, 6} and set(product_vectors) == {1, 2, 4, 5}
    for row in result_df.filter("version = 3").collect():
        scores = {
            item_id: np.dot(client_vectors[row.client], vector)
            for item_id, vector in product_vectors.items()
        }
        assert row.score == pytest.approx(scores[row.item_id]) == max(scores.values())


def test_micro_batch_does_not_scan_stored_counts(spark, feed, output):
    stream = feed(*([ticket(n, item("A"))] for n in range(3)))
    with rows_made(spark, "name:string,purchases:bigint") as scan_row_counts:
        result_df = counts.InteractionCounts(spark, output).run(stream)
    assert sum(scan_row_counts) == 0
    assert rows(result_df) == to_multiset((1, "A", 3))


def test_reads_skip_layers_written_before_refit(spark, feed, saved, output):
    job = suggestions.ModelRefresh(spark, output, *saved, refit_every=1, k=1)
    assert rows(job.run(feed([ticket(1, item("A"))])), "client", "name") == to_multiset(
        (1, "A")
    )
    for table in (job.vectors, job.suggestions):
        layers = {Path(file).parents[1].name for file in table.read().inputFiles()}
        assert [int(layer.partition("-")[2]) for layer in layers] == [1]


def test_new_product_vector_is_solved_against_all_clients(spark, feed, saved, output):
    job = suggestions.ModelRefresh(spark, output, *saved)
    job.run(feed([ticket(1, item("NEW"))]))
    buyer_vector = np.array([1.0, 0.5])
    non_buyer_vector = np.array([0.0, 1.0])
    normal_matrix = (
        41 * np.outer(buyer_vector, buyer_vector)
        + np.outer(non_buyer_vector, non_buyer_vector)
        + np.eye(2)
    )
    actual = dict(job.model().products.collect())[4]
    assert actual == pytest.approx(np.linalg.solve(normal_matrix, 41 * buyer_vector))


def test_replay_preserves_order_across_batches(spark, output):
    unordered_df = tickets(
        *(ticket(n, loaded_at=minutes_after_noon(n * 37 % 60)) for n in range(60))
    )
    batches = []
    query = (
        replay_rows(unordered_df, "loaded_at", 4)
        .writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.toArrow()["loaded_at"])
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=output)
    )
    query.awaitTermination()
    assert len(batches) == 4
    load_times = [
        timestamp for batch in batches for timestamp in sorted(batch.to_pylist())
    ]
    assert load_times == [minutes_after_noon(n) for n in range(60)]


def test_small_dump_files_are_coalesced_on_landing(spark, tmp_path, output):
    file_contents = {f"f{n}": dump_document(ticket(n, item("TEA"))) for n in range(60)}
    feed = Feed(write_files(tmp_path / "dump", **file_contents))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        ingested_df = ingest.DumpIngest(spark, output).run(
            ingest.watch_dump(spark, feed)
        )
    assert rows(ingested_df, "ticket_id") == to_multiset(
        *((str(n),) for n in range(60))
    )
    landing_files = spark.read.parquet(f"{output}/landing").inputFiles()
    assert len(landing_files) <= spark.sparkContext.defaultParallelism
