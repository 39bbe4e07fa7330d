from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.building import (
    CATALOG_SCHEMA,
    COUNTS_SCHEMA,
    day,
    make_df,
    item,
    line,
    lines,
    minutes_after_noon,
    read_text,
    ticket,
    tickets,
)
from tests.comparing import to_multiset, rows
from tests.executions import rows_made
from tests.stopping import stopped_before_commit
from tillroll import cli
from tillroll.plans import incremental
from tillroll.sources import filesystem
from tillroll.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    SummedTable,
    partition_by_date,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def pairs(*records):
    return make_df(KEY_VALUE_SCHEMA, records)


def test_keyed_table_merge_replaces_all_rows_for_key(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], snapshot_every=2)
    assert table.read().count() == 0
    table.create(pairs(("a", 1), ("a", 1), ("b", 2), (None, 3)))
    table.create(pairs(("ignored", 0)))
    table.merge(1, pairs(("b", 4), ("b", 5), (None, 6)))
    table.merge(2, pairs(("c", 7)), clear=pairs(("b", 0), ("c", 0)))
    table.merge(5, pairs((None, 8)))
    table.merge(2, pairs(("repeated", 0)))

    assert rows(table.read()) == to_multiset(("a", 1), ("a", 1), ("c", 7), (None, 8))
    assert rows(table.read(before=2)) == to_multiset(
        ("a", 1), ("a", 1), ("b", 4), ("b", 5), (None, 6)
    )
    active_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    superseded_dirs = {Path(path).parent.name for path in table.superseded_folders()}
    assert (
        len(active_dirs) == 2
        and len(superseded_dirs) == 3
        and active_dirs.isdisjoint(superseded_dirs)
    )
    with pytest.raises(ValueError):
        table.merge(4, pairs(("out of turn", 0)))


def test_keyed_table_increments_values_and_deletes_matching_rows(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    table.add(1, pairs(("a", 1), ("b", 2), (None, 3)))
    table.add(2, pairs(("a", -1), (None, 1)), delete_if=col("value") == 0)
    assert rows(table.read()) == to_multiset(("b", 2), (None, 4))


def test_overwrite_replaces_all_partitions_on_commit(spark, output):
    schema = "day date, value bigint"
    table = KeyedTable(spark, output, schema, ["day"], partition_by_date("day"))
    table.merge(1, make_df(schema, [(day(-400), 1), (day(0), 1)]))
    with stopped_before_commit(table, 2):
        table.overwrite(2, make_df(schema, [(day(400), 9)]))
    assert rows(table.read()) == to_multiset((day(-400), 1), (day(0), 1))
    table.overwrite(2, make_df(schema, [(day(1), 2)]))
    table.overwrite(2, make_df(schema, [(day(2), 9)]))
    assert rows(table.read()) == to_multiset((day(1), 2))
    table.overwrite(3, make_df(schema, []))
    assert table.read().count() == 0


def test_summed_table_resumes_from_existing_totals_and_compacts(spark, output):
    existing_table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    existing_table.add(1, pairs(("a", 1), ("b", 2), (None, 3)))
    existing_table.add(2, pairs(("b", 1)))
    table = SummedTable(spark, output, KEY_VALUE_SCHEMA, "value", snapshot_every=4)
    table.add(3, pairs(("a", -1), (None, 1), (None, 1)))
    table.add(3, pairs(("repeated", 1)))
    assert rows(table.read()) == to_multiset(("b", 3), (None, 5))
    assert rows(table.terms(pairs((None, 0)))) == to_multiset(
        (None, 3), (None, 1), (None, 1)
    )

    table.add(4, pairs(("c", 7)))
    assert rows(table.added(4)) == to_multiset(("c", 7))
    assert rows(table.terms()) == to_multiset(("b", 3), ("c", 7), (None, 5))
    table.add(5, pairs(("a", 2), ("c", -7)))
    assert rows(table.read()) == to_multiset(("a", 2), ("b", 3), (None, 5))
    assert len(table.superseded_folders()) == 4


def corrupt_files(base_dir, pattern):
    """Deliberately corrupt the matching Parquet files so that any job reading them fails."""
    files = list(Path(base_dir).glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_text("junk")


def test_batch_reads_and_rewrites_only_affected_partitions(spark, output):
    schema = "day date, value bigint"
    table = KeyedTable(
        spark, output, schema, ["day"], partition_by_date("day"), snapshot_every=2
    )
    table.create(make_df(schema, [(day(-400), 1), (day(0), 1)]))
    old_partition, recent_partition = sorted(
        path.name for path in Path(output).glob("snapshot-*/_part=*")
    )
    corrupt_files(output, f"*/{old_partition}")
    batch_df = make_df(schema, [(day(0), 1)])
    for version in (1, 2, 3):
        table.add(version, batch_df)
    assert rows(table.read(keys=batch_df)) == to_multiset((day(0), 4))
    assert [path.name for path in Path(output).glob("snapshot-*2/_part=*")] == [
        recent_partition
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_new_tickets_are_merged_without_scanning_existing_tickets(spark, output):
    incremental.merge_delivery(tickets(ticket(10**8, item("A"))), output, 1)
    corrupt_files(output, "history/lines/*/*")
    corrupt_files(output, "counts/ledger/*/*")
    incremental.merge_delivery(tickets(ticket(2 * 10**8, item("A"))), output, 2)
    counts_df = incremental.StoredCounts(spark, f"{output}/counts").read()
    assert rows(counts_df) == to_multiset((1, 100000, 2, 1))


def test_long_lived_table_read_limits_listings_and_scanned_directories(
    spark, output, monkeypatch
):
    table = AppendTable(spark, output, KEY_VALUE_SCHEMA, snapshot_every=2)
    versions = [hundreds * 100 + n for hundreds in (0, 1, 100) for n in (2, 3)]
    for version in versions:
        table.append(version, pairs(("a", version)))
    listed_names = []
    original_list_names = filesystem.list_names

    def spy_list_names(*args):
        listed_names.extend(names := original_list_names(*args))
        return names

    monkeypatch.setattr(filesystem, "list_names", spy_list_names)
    result_df = table.read()
    assert rows(result_df, "value") == to_multiset(*zip(versions))
    assert len([name for name in listed_names if name.startswith("version")]) == 2
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 3


def test_uncommitted_version_is_not_visible(spark, output):
    table = AppendTable(spark, output, KEY_VALUE_SCHEMA)
    with stopped_before_commit(table, 1):
        table.append(1, pairs(("lost", 1)))
    assert table.read().count() == 0
    table.append(1, pairs(("a", 1)))
    table.append(1, pairs(("a", 1)))
    assert rows(table.read()) == to_multiset(("a", 1))


@pytest.mark.parametrize("newest_first", [False, True])
def test_history_merge_is_independent_of_batch_order(spark, output, newest_first):
    older_df = tickets(
        *(ticket(1 + n, item("OLD"), ticket_id=key) for n, key in enumerate("rvu"))
    )
    newer_df = tickets(
        *[ticket(5, item("NEW"), item("NEW"), ticket_id="r", client=2)] * 2,
        ticket(6, ticket_id="v"),
        ticket(7, item("NEW"), ticket_id="u", date_raw=""),
    )
    history = incremental.PurchaseHistory(spark, output)
    history.create(
        lines(*[line("KEPT", ticket_id="k")] * 2, line("STORED", ticket_id="r"))
    )
    for batch_df in (
        [newer_df, older_df] if newest_first else [older_df, newer_df, newer_df]
    ):
        history.merge(batch_df)
    assert rows(history.read(), "client", "name") == to_multiset(
        *[(1, "KEPT"), (2, "NEW")] * 2
    )
    assert rows(spark.read.parquet(f"{output}/undated_tickets"), "seq") == to_multiset(
        (7,)
    )


def test_catalog_ids_are_stable_across_failures_and_retries(spark, output):
    catalog = incremental.StoredCatalog(spark, output)
    catalog.create(make_df(CATALOG_SCHEMA, [(7, "TEA"), (3, "TEA"), (9, "RETIRED")]))
    batch_df = tickets(ticket(1, item("TEA", 2, "3.00"), item("(Z)"), item("A")))
    with stopped_before_commit(catalog.table, 1):
        catalog.merge(1, batch_df)
    catalog.merge(1, batch_df)
    catalog.merge(1, batch_df)
    assert rows(catalog.read()) == to_multiset(
        (3, "TEA", 1.5, "sold"),
        (7, "TEA", 1.5, "sold"),
        (9, "RETIRED", None, "unsold"),
        (10, "A", 1.0, "new"),
        (11, "Z", 1.0, "new"),
    )


def test_tickets_are_counted_exactly_once_across_failures_and_runs(spark, output):
    catalog_df = make_df(CATALOG_SCHEMA, [(7, "TEA"), (3, "TEA")])
    counts = incremental.StoredCounts(spark, output)
    counts.create(make_df(COUNTS_SCHEMA, [(1, 3, 10), (2, 3, 1)]))
    first_ticket = ticket(1, item("TEA"), item("TEA", -1), item("UNLISTED"))
    with stopped_before_commit(counts.table, 1):
        counts.merge(1, tickets(first_ticket, first_ticket), catalog_df)
    counts.merge(1, tickets(first_ticket, first_ticket), catalog_df)
    assert rows(counts.read()) == to_multiset((1, 3, 11, 1), (2, 3, 1, 0))
    assert rows(
        spark.read.parquet(f"{output}/unlisted_products"), "name"
    ) == to_multiset(("UNLISTED",))

    counts.merge(
        2,
        tickets(first_ticket | {"seq": 2}, ticket(3, item("TEA"), client=5)),
        catalog_df,
    )
    counts.export()
    assert sorted(read_text(f"{output}/counts_text")) == ["1 3 11", "2 3 1", "5 3 1"]


def test_late_arriving_tickets_update_daily_totals(spark, output):
    tickets_df = tickets(
        *[ticket(1, item("A"))] * 2,
        ticket(2, item("A", 2), loaded_at=minutes_after_noon(10), ticket_id="1"),
        ticket(3, item("A"), loaded_at=minutes_after_noon(99), date_raw="soon"),
    )
    totals = incremental.DailyTotals(spark, output)
    batch_bounds = [None, minutes_after_noon(10), minutes_after_noon(20), None]
    with stopped_before_commit(totals.table, 2):
        totals.refresh(tickets_df, batch_bounds)
    assert rows(totals.read()) == to_multiset((day(0), "A", 1, 1, 1))
    totals.refresh(tickets_df, batch_bounds)
    totals.refresh(tickets_df, batch_bounds)
    assert rows(totals.read()) == to_multiset((day(0), "A", 2, 3, 2))
    assert rows(spark.read.parquet(f"{output}/undated_tickets"), "seq") == to_multiset(
        (3,)
    )


def test_cli_merges_batch_and_prints_report(spark, tmp_path, output, capsys):
    batch_path = str(tmp_path / "delivery")
    tickets(ticket(1, item("TEA"))).write.parquet(batch_path)
    path_args = ["--tickets", batch_path, "--output", output]
    cli.main(["merge", *path_args, "--run", "1"])
    counts_df = incremental.StoredCounts(spark, f"{output}/counts").read()
    assert rows(counts_df) == to_multiset((1, 100000, 1, 1))
    assert rows(
        incremental.PurchaseHistory(spark, f"{output}/history").read()
    ) == to_multiset(line("TEA"))

    cli.main(["report", *path_args, "--end", "2016-03-01", "--days", "1"])
    assert "TEA  -  1.00  (100.00 %)" in capsys.readouterr().out


def test_history_read_broadcasts_only_updated_tickets(spark, output):
    history = incremental.PurchaseHistory(spark, output)
    history.create(lines(*(line("OLD", ticket_id=n) for n in (1, 1, 2, 2))))
    history.merge(tickets(*(ticket(n, item("NEW")) for n in range(2, 50))))
    current_df = history.read()
    with rows_made(spark, "BroadcastExchange") as broadcast_row_counts:
        actual = rows(current_df, "ticket_id", "name")
    assert actual == to_multiset(
        ("1", "OLD"), ("1", "OLD"), *((str(n), "NEW") for n in range(2, 50))
    )
    assert broadcast_row_counts == [1]
