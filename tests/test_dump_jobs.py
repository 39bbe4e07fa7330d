"""End-to-end tests from raw dump to report, using eight synthetic tickets that can be checked by hand."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.building import (
    clients,
    day,
    dump_document,
    item,
    read_text,
    ticket,
    write_files,
)
from tests.comparing import to_multiset, rows
from tillroll import cli
from tillroll.plans import dump_jobs
from tillroll.plans.dump_jobs import DumpSource
from tillroll.schemas import ITEM_FIELDS

A, B, C, D = range(77000000001, 77000000005)
SALES = [
    ("2016-02-27T10:00:00.000+0000", None, "BREAD/1/1.00"),
    ("2016-02-27T23:59:59.000+0000", D, "BREAD/9/9.00"),
    (
        "2016-02-28T00:00:00.000+0000",
        A,
        "BREAD/1/1.00;BREAD/3/2.40;None/1/0.50;MILK 1,5L/2/3.00;EGGS/0/0.00",
    ),
    ("2016-02-29T09:00:00.000+0000", None, "RICE/5/5.00"),
    (
        "2016-02-29T12:00:00.000+0000",
        B,
        "BREAD/2/2.40;OIL (1L)/3/12.00;RICE/6/6.00;TEA [BOX]/1/2.00",
    ),
    ("2016-03-01T23:30:00.000-0500", A, "BREAD/1/1.00;MILK 1.5L/1/1.70;SALT/5/2.00"),
    ("2016-03-01T08:00:00.000+0000", C, "OIL 1L/-1/-4.00;SOAP/6/6.00;JAM/1/1.50"),
    ("2016-03-02T00:00:00.000+0000", B, "RICE/4/4.00"),
]
WINDOW_ARGS = ["--end", "2016-03-01", "--days", "3"]


@pytest.fixture
def dump(spark, tmp_path):
    documents = []
    for seq, (date_raw, client, item_specs) in enumerate(SALES, 1):
        items = (item(*spec.split("/")) for spec in item_specs.split(";"))
        documents.append(
            dump_document(ticket(seq, *items, date_raw=date_raw, client=client))
        )
    # The ninth document is intentionally truncated.
    return write_files(
        tmp_path / "dump", export="".join(documents) + '{\n    "_id" : 9,'
    )


def test_preprocessing_writes_every_table(spark, dump, output):
    cli.main(["preprocess", "--dump", dump, "--output", output, "--text", *WINDOW_ARGS])

    def read_sorted_lines(table):
        return sorted(read_text(f"{output}/text/{table}"))

    assert read_sorted_lines("item_stats") == [
        "100000     BREAD     1.00     7     6.80     3",
        "100001     JAM     1.50     1     1.50     1",
        "100002     MILK 1.5L     1.60     3     4.70     2",
        "100003     OIL 1L     4.00     2     8.00     2",
        "100004     RICE     1.00     6     6.00     1",
        "100005     SALT     0.40     5     2.00     1",
        "100006     SOAP     1.00     6     6.00     1",
        "100007     TEA BOX     2.00     1     2.00     1",
    ]
    assert read_sorted_lines("clients") == [
        f"{A} -309411312",
        f"{B} -309411309",
        f"{C} -309411310",
    ]
    assert read_sorted_lines("interactions")[:3] == [
        f"{A} 100000 2",
        f"{A} 100002 2",
        f"{A} 100005 1",
    ]
    assert (
        read_sorted_lines("lines")[0]
        == f"{A}     3     BREAD     1     1.00     2016-02-28     1"
    )
    expected_counts = {
        "narrow_lines": 13,
        "ticket_items": 12,
        "encoded_items": 12,
        "interactions": 10,
    }
    assert {
        name: spark.read.parquet(f"{output}/{name}").count() for name in expected_counts
    } == expected_counts
    assert rows(
        spark.read.parquet(f"{output}/broken_documents"), "doc_no"
    ) == to_multiset((9,))

    input_args = [
        "--counts",
        f"{output}/text/interactions",
        "--catalog",
        f"{output}/text/item_names",
    ]
    cli.main(
        [
            "recommend",
            *input_args,
            "--output",
            output,
            "--top",
            "3",
            "--clients",
            str(A),
            "7700",
        ]
    )
    suggestions_df = spark.read.parquet(f"{output}/suggestions")
    assert rows(suggestions_df, "client", "name") == to_multiset(
        (A, "BREAD"), (A, "MILK 1.5L"), (A, "SALT")
    )
    assert rows(spark.read.parquet(f"{output}/unknown_clients")) == to_multiset((7700,))


def test_full_run_overwrites_previous_output(spark, dump, output, capsys):
    empty_result = dump_jobs.dump_to_recommendations(
        spark, DumpSource(dump), output, "1999-01-01", 3, clients(A)
    )
    assert empty_result.overview().count() == 0 and rows(
        empty_result.unknown_clients
    ) == to_multiset((A,))
    assert read_text(f"{output}/sales_report") == ["0.00"]
    Path(output, "lines", "part-left-by-a-stopped-run.parquet").write_text(
        "half a file"
    )

    cli.main(
        [
            "run",
            "--dump",
            dump,
            "--output",
            output,
            *WINDOW_ARGS,
            "--clients",
            str(A),
            str(D),
        ]
    )
    report = read_text(f"{output}/sales_report")
    assert len(report) == 8 + 6 + 1 + 7
    assert report[:2] == [
        "BREAD  -  3     6.80  (18.38 %)",
        "MILK 1.5L  -  2     4.70  (12.70 %)",
    ]
    assert report[14:] == [
        "37.00",
        "OIL 1L  -  8.00  (21.62 %)",
        "BREAD  -  6.80  (18.38 %)",
        "RICE  -  6.00  (16.22 %)",
        "SOAP  -  6.00  (16.22 %)",
        "MILK 1.5L  -  4.70  (12.70 %)",
        "SALT  -  2.00  (5.41 %)",
        "TEA BOX  -  2.00  (5.41 %)",
    ]
    suggestions_df = spark.read.parquet(f"{output}/suggestions")
    assert rows(suggestions_df, "client", "rank") == to_multiset(
        *((A, rank) for rank in range(1, 6))
    )
    assert rows(spark.read.parquet(f"{output}/id_ranges")) == to_multiset(
        (A, C, 100000, 100007)
    )
    assert spark.read.parquet(f"{output}/catalog_preview").count() == 8
    stdout = capsys.readouterr().out
    assert report[0] in stdout and f"Client {D} has no ticket" in stdout


def test_text_mode_prints_all_ties_and_matches_direct_recommendations(
    spark, tmp_path, output, capsys
):
    sales = [ticket(n, item(f"P{n}"), client=n % 9) for n in range(500)]
    folder = write_files(tmp_path / "ties", a="".join(map(dump_document, sales)))
    cli.main(
        [
            "run",
            "--dump",
            folder,
            "--output",
            output,
            *WINDOW_ARGS,
            "--clients",
            "1",
            "--text",
        ]
    )
    assert capsys.readouterr().out.count("(0.20 %)") == 3 * 500
    assert len(read_text(f"{output}/text/interactions")) == 500

    source = DumpSource(folder, ITEM_FIELDS)
    direct_output = str(tmp_path / "direct")
    direct_result = dump_jobs.dump_to_recommendations(
        spark, source, direct_output, day(0), 3, clients(1)
    )
    text_mode_df = spark.read.parquet(f"{output}/suggestions")
    assert rows(text_mode_df, "rank", "name") == rows(
        direct_result.suggestions, "rank", "name"
    )


def test_client_without_valid_lines_is_known_but_gets_no_recommendations(
    spark, tmp_path, output
):
    sales = [ticket(1, item("B"), item("A")), ticket(2, item("A", 0), client=2)]
    source = DumpSource(
        write_files(tmp_path / "dump", a="".join(map(dump_document, sales)))
    )
    result = dump_jobs.dump_to_recommendations(
        spark, source, output, day(0), 1, clients(1, 2), k=1
    )
    assert result.unknown_clients.count() == 0
    assert rows(
        result.overview(), "section", "client", "place", "rank", "name"
    ) == to_multiset(
        *((section, None, 1, 1, "A") for section in ("popularity", "units", "income")),
        *((section, None, 2, 1, "B") for section in ("popularity", "units", "income")),
        ("suggestion", 1, 1, 1, "A"),
    )


def test_clean_json_writes_plain_json_and_can_forward_fill_clients(spark, dump, output):
    source = DumpSource(dump, fill_clients=True)
    result_df = dump_jobs.dump_to_clean_json(spark, source, output, "2016-02-29", 3)
    assert rows(result_df, "ticket_id", "client") == to_multiset(
        ("2", D), ("3", A), ("4", A), ("5", B)
    )
    assert {
        "_id": "4",
        "mall": "1",
        "date": "2016-02-29",
        "client": A,
        "items": [{"name": "RICE", "units": 5, "amount": Decimal("5.00")}],
    } in map(json.loads, read_text(f"{output}/tickets"))


def test_json_array_input_uses_same_cleaning_rules(spark, tmp_path, output):
    items = [{"article": name, "quantity": 2, "total": 3} for name in ("TEA", "None")]
    sales = [
        {"_id": 1, "date": "2016-03-01", "client": c, "items": items} for c in (A, None)
    ]
    folder = write_files(tmp_path / "json", a=json.dumps(sales))
    cli.main(
        ["clean-json", "--dump", folder, "--json", "--output", output, *WINDOW_ARGS]
    )
    [cleaned] = map(json.loads, read_text(f"{output}/tickets"))
    assert cleaned["items"] == [{"name": "TEA", "units": 2, "amount": 3}]


@pytest.mark.parametrize("end, days", [("2016-02-30", 3), ("2016-03-01", 0)])
def test_invalid_arguments_are_rejected_before_writing_output(
    spark, dump, output, end, days
):
    with pytest.raises(ValueError):
        dump_jobs.dump_to_recommendations(
            spark, DumpSource(dump), output, end, days, clients(A)
        )
    window_args = ["--end", end, "--days", str(days)]
    with pytest.raises(SystemExit):
        cli.main(["clean-json", "--dump", dump, "--output", output, *window_args])
    assert not Path(output).exists()
