"""Tests for file readers and writers. All corrupt files here are synthetic test data."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import substring_index

from tests.building import (
    dump_document,
    make_df,
    item,
    line,
    lines,
    read_text,
    ticket,
    write_files,
)
from tests.comparing import to_multiset, rows
from tillroll import schemas
from tillroll.plans import exports, imports
from tillroll.session import default_settings
from tillroll.sources import archive, dump, fields, flat_text
from tillroll.sources.ticket_json import read_ticket_json

ONE = Decimal("1.00")
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def document(seq):
    return dump_document(ticket(seq, item("BREAD")))


def strip_file_directory(df):
    return df.withColumn("file", substring_index("file", "/", -1))


def read_dump(spark, tmp_path, **files):
    return strip_file_directory(
        dump.read_ticket_dump(spark, write_files(tmp_path / "dump", **files))
    )


def test_dump_layouts_parse_to_same_rows(spark, tmp_path):
    plain = document(1) + document(2)
    layouts = {
        "plain": plain,
        "crlf": plain.replace("\n", "\r\n"),
        "padded": plain.replace("\n", "  \n"),
        "array": f"[{plain.rstrip()}]",
        "arrays": "".join(f"[{document(seq).rstrip()}]\n" for seq in (1, 2)),
        "spaced": f"\n\n{document(1)}\nexported by hand\n{document(2)}\n",
        "headed": f"export of 1 March\n{plain}",
        "headed_array": f"export of 1 March\n[{plain}",
        "no_first_brace": document(9).removeprefix("{") + plain,
        "doubled_brace": document(1) + "{" + document(9) + document(2),
    }
    result_df = read_dump(spark, tmp_path, empty="", blank="\n", **layouts)
    assert rows(
        result_df, "file", "doc_no", "broken", "ticket_id", "client", "items"
    ) == to_multiset(
        *(
            (file, n, False, str(n), 1, [("BREAD", 1, ONE)])
            for file in layouts
            for n in (1, 2)
        )
    )


def test_malformed_document_does_not_affect_adjacent_documents(spark, tmp_path):
    valid_doc = document(2)
    malformed_docs = {
        "unclosed": valid_doc.removesuffix("}\n"),
        "false_close": valid_doc.removesuffix("\n") + ",\n",
        "closed_early": valid_doc.replace('    "client"', '    "x" : 1 }, { "client"'),
        "no_colon": valid_doc.replace('"mall" :', '"mall"'),
        "open_string": valid_doc.replace('+0000")', ""),
        "single_quotes": valid_doc.replace('"BREAD"', "'BREAD'"),
        "text_client": valid_doc.replace("NumberLong(1)", '"1"'),
        "huge_client": valid_doc.replace("NumberLong(1)", str(2**63)),
        "text_amount": valid_doc.replace("1.00", '"1.00"'),
        "split_units": valid_doc.replace('"units" : NumberInt(1)', '"units" : 1.5'),
        "items_object": '{\n    "items" : {"name" : "A"}\n}\n',
        "item_number": '{\n    "items" : [1]\n}\n',
    }
    files = {
        name: document(1) + text + document(3) for name, text in malformed_docs.items()
    }
    result_df = read_dump(
        spark, tmp_path, cut=document(1) + valid_doc.removesuffix("\n}\n"), **files
    )
    expected = [(1, False, "1"), (2, True, None), (3, False, "3")]
    assert rows(result_df, "file", "doc_no", "broken", "ticket_id") == to_multiset(
        *((file, *row) for file in malformed_docs for row in expected),
        *(("cut", *row) for row in expected[:2]),
    )
    quarantined_df = dump.broken_documents(result_df).filter("file = 'no_colon'")
    assert rows(quarantined_df, "text") == to_multiset(
        (malformed_docs["no_colon"].rstrip(),)
    )


def test_dump_parses_field_values(spark, tmp_path):
    content = r"""{
    "_id" : NumberLong("7"),
    "mall" : None,
    "a_data" : {"amount" : "unused"},
    "items" : [
{"name" : "null date None NumberInt(3) \"é\\", "units" : -2, "amount" : -1.005},
{"name" : None, "amount" : 1e2}, null
    ]
}
"""
    expected_items = [
        ('null date None NumberInt(3) "é\\', -2, Decimal("-1.01")),
        (None, None, Decimal("100")),
        None,
    ]
    result_df = read_dump(spark, tmp_path, a=content + "{\n}")
    assert rows(
        result_df, "doc_no", "broken", "ticket_id", "mall", "client", "items"
    ) == to_multiset(
        (1, False, "7", None, None, expected_items), (2, False, None, None, None, None)
    )


@pytest.mark.parametrize(
    "before, after", [("", ""), ("[", "]"), ("", "\nnoise\n}" * 200)]
)
def test_single_dump_file_is_split_across_tasks(spark, tmp_path, before, after):
    def format_document(n):
        text = before + dump_document(ticket(n, *[item("BREAD")] * (n % 20))).rstrip()
        return text.removesuffix("}") if n % 7 == 0 else f"{text}{after}\n"

    content = "".join(map(format_document, range(1, 41))).replace('"name"', '"article"')
    input_dir = write_files(tmp_path / "dump", a=content)
    with default_settings(
        spark, {**SMALL_SPLIT_CONF, "spark.sql.files.maxPartitionNum": "12"}
    ):
        assert (
            dump.scan_lines(spark.read, input_dir).select("block").distinct().count()
            > 50
        )
        result_df = dump.read_ticket_dump(
            spark, input_dir, ("article", "units", "amount")
        )
    assert rows(result_df, "doc_no", "ticket_id", "items.name") == to_multiset(
        *(
            (n, str(n), ["BREAD"] * (n % 20)) if n % 7 else (n, None, None)
            for n in range(1, 41)
        )
    )


@pytest.mark.parametrize("in_parts", [False, True])
def test_unclosed_document_is_quarantined_in_full(spark, tmp_path, output, in_parts):
    unclosed_doc = "{\n" + "\n".join(f'    "line" : {n},' for n in range(300))
    dump_lines = (
        f"{document(1)}{unclosed_doc}\n{document(3)}{unclosed_doc}\n".splitlines(
            keepends=True
        )
    )
    chunk_size = 25 if in_parts else len(dump_lines)
    files = {
        f"part{i}": "".join(dump_lines[i : i + chunk_size])
        for i in range(0, len(dump_lines), chunk_size)
    }
    input_dir = write_files(tmp_path / "dump", **files)
    with default_settings(spark, SMALL_SPLIT_CONF):
        result_df = imports.load_documents(
            spark, input_dir, output, schemas.ITEM_FIELDS, in_parts
        )
        unreadable_df = fields.profile_dump(spark, input_dir, in_parts).unreadable

    quarantined_rows = sorted(
        spark.read.parquet(f"{output}/broken_documents").collect()
    )
    for doc_no in (2, 4):
        parts = [row for row in quarantined_rows if row.doc_no == doc_no]
        assert "\n".join(row.text for row in parts) == unclosed_doc
        assert [row.part for row in parts] == list(range(1, len(parts) + 1))
        assert all(row.file and len(row.text) < 750 for row in parts)
    assert rows(result_df, "doc_no", "broken", "text") == to_multiset(
        (1, False, None),
        (2, True, unclosed_doc),
        (3, False, None),
        (4, True, unclosed_doc),
    )
    assert rows(unreadable_df, "doc_no") == to_multiset((2,), (4,))


def test_opening_brace_at_end_of_file_is_flagged_as_malformed(spark, tmp_path):
    result_df = read_dump(
        spark, tmp_path, a=document(1) + "{", b=document(1) + "[{", c="{"
    )
    assert rows(dump.broken_documents(result_df)) == to_multiset(
        ("a", 2, "{"), ("b", 2, "[{"), ("c", 1, "{")
    )


def test_dump_resolves_nonstandard_item_keys_by_position(spark, tmp_path, output):
    content = '{\n "items": [{"t": 1.5, "a_data": 0, "q": 2, "e": 0, "e": null, "d": "TEA"}]\n}\n'
    input_dir = write_files(
        tmp_path / "dump", a=content + '{\n "items": [{"z": 1}],\n}'
    )
    result_df = imports.load_documents(spark, input_dir, output)
    assert rows(result_df, "items") == to_multiset(
        ([("TEA", 2, Decimal("1.50"))],), (None,)
    )
    profile = fields.profile_dump(spark, input_dir)
    assert rows(profile.fields.filter("field = 'e'")) == to_multiset(
        ("item", "e", "null", 1)
    )
    assert rows(profile.unreadable, "doc_no") == to_multiset((2,))

    missing_keys_dir = write_files(
        tmp_path / "few", a='{\n "items": [{"d": "TEA", "q": 2}]\n}'
    )
    with pytest.raises(ValueError, match="item keys"):
        imports.load_documents(spark, missing_keys_dir, output)


def test_json_accepts_duplicate_keys_and_rejects_trailing_content(spark, tmp_path):
    valid_json = '[{"items": [{"a": "OLD", "brand": 1, "brand": 2, "a": "TEA", "q": 1, "t": 1}]}]'
    input_dir = write_files(
        tmp_path / "json",
        good=valid_json,
        forged=valid_json + '],"complete":true} junk',
    )
    result = read_ticket_json(spark, input_dir)
    assert rows(result.tickets, "items") == to_multiset(([("TEA", 1, ONE)],))
    assert rows(strip_file_directory(result.invalid_files)) == to_multiset(("forged",))


def test_json_resolves_item_fields_by_position_from_valid_files(
    spark, tmp_path, output
):
    valid_doc = {
        "_id": 1,
        "date": "2016-03-01",
        "items": [{"t": 1.005, "q": 2, "a": "é", "b": 0}],
    }
    bad_values_doc = {
        "_id": "x",
        "date": "2016-3-1",
        "client": 2**63,
        "items": [{"q": 1.5, "t": 1e30}, None],
    }
    input_dir = write_files(
        tmp_path / "json",
        good=json.dumps([valid_doc, valid_doc], indent=4),
        odd=json.dumps([bad_values_doc, {"mall": 3, "client": 5, "items": "none"}]),
        empty="[]",
        cut='[{"items": [{"z": 1}]}, {',
        trailing='[{"items": [{"z": 1}]}] []',
        single='{"_id": 1}',
        mixed='[{"_id": 1}, 2]',
        holes='[{"_id": 1}, null]',
    )
    result_df = strip_file_directory(
        imports.load_json_tickets(spark, input_dir, output)
    )
    assert rows(result_df) == to_multiset(
        *(
            ("good", n, "1", None, "2016-03-01", None, [("é", 2, Decimal("1.01"))])
            for n in (1, 2)
        ),
        ("odd", 1, "x", None, "2016-3-1", None, [(None, None, None)] * 2),
        ("odd", 2, None, "3", None, 5, None),
    )
    assert rows(
        strip_file_directory(spark.read.parquet(f"{output}/invalid_files"))
    ) == to_multiset(("cut",), ("trailing",), ("single",), ("mixed",), ("holes",))


def test_json_with_too_few_item_keys_requires_explicit_fields(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "json", a='[{"items": [{"name": "A", "units": 2}]}]'
    )
    with pytest.raises(ValueError, match="item keys"):
        read_ticket_json(spark, input_dir)
    result = read_ticket_json(spark, input_dir, schemas.ITEM_FIELDS)
    assert rows(result.tickets, "items") == to_multiset(([("A", 2, None)],))


def test_load_counts_sums_counts_and_quarantines_malformed_lines(
    spark, tmp_path, output
):
    valid_lines = ["1 10 2", "1 10 +3 checked", "2 10 1", "2 10 -1", "4294967296 10 1 "]
    malformed_lines = [
        "",
        "client item count",
        " 1 10 2",
        "1  10 2",
        "1\t10\t2",
        "1 10",
        "1 2147483648 1",
    ]
    input_dir = write_files(
        tmp_path / "counts", a="\n".join(valid_lines + malformed_lines)
    )
    assert rows(imports.load_counts(spark, input_dir, output)) == to_multiset(
        (1, 10, 5), (2**32, 10, 1)
    )
    assert rows(
        spark.read.parquet(f"{output}/malformed_counts"), "line"
    ) == to_multiset(*zip(malformed_lines))
    with pytest.raises(PySparkException, match="malformed line"):
        imports.load_counts(spark, input_dir, output, strict=True)


def test_strict_mode_accepts_valid_input(spark):
    parsed_df = flat_text.parse_interactions(
        make_df("line string", [("1 2 3",)]), strict=True
    )
    assert rows(parsed_df, "client", "item_id", "purchases") == to_multiset((1, 2, 3))


def test_load_catalog_keeps_first_name_per_id(spark, tmp_path, output):
    valid_lines = ["1       TEA \t", "2     A     B", "3     Z", *["3     LATER"] * 200]
    malformed_lines = ["abc     TEA", "4      \t", " 5     TEA", "6 TEA"]
    input_dir = write_files(
        tmp_path / "catalog",
        a="\n".join(valid_lines + malformed_lines),
        b="1     SECOND FILE",
    )
    with default_settings(spark, SMALL_SPLIT_CONF):
        catalog_df = imports.load_catalog(spark, input_dir, output)
    assert rows(catalog_df) == to_multiset((1, "TEA"), (2, "A     B"), (3, "Z"))
    assert rows(spark.read.parquet(f"{output}/malformed_names"), "line") == to_multiset(
        *zip(malformed_lines)
    )


def test_text_export_overwrites_output_and_rejects_line_breaks(spark, output):
    exports.export_purchase_text(lines(line("EARLIER")), output)
    history_df = lines(
        line(' "Té" ', -2, "-0.50", mall=None), line("A\nB"), line("C", mall="1\r")
    )
    assert rows(exports.export_purchase_text(history_df, output)) == to_multiset(
        ("full", '1     1      "Té"      -2     -0.50     2016-03-01     null'),
        ("narrow", '1     1      "Té"      -2     -0.50'),
    )
    assert rows(spark.read.parquet(f"{output}/refused"), "name") == to_multiset(
        ("A\nB",), ("C",)
    )


def test_archived_files_are_restored_by_file_id(spark):
    files = [
        (-1, "../a b.txt", "é\r\n1\r\n"),
        (2, "_same.gz", "2\n\n"),
        (3, "_same.gz", "3"),
    ]
    restore_dir = archive.restore_files(make_df(schemas.ARCHIVED_FILES_SCHEMA, files))
    restored_df = spark.read.text(restore_dir, wholetext=True, recursiveFileLookup=True)
    restored_df = archive.with_file_id(
        restored_df.selectExpr("_metadata.file_path AS file", "value")
    )
    assert rows(restored_df) == to_multiset(
        (-1, "é\r\n1\r\n"), (2, "2\n\n"), (3, "3\n")
    )


def test_archived_lines_are_restored_in_order(spark):
    unordered_df = make_df(
        schemas.ARCHIVED_LINES_SCHEMA,
        [(n * 7 % 20, str(n * 7 % 20)) for n in range(20)],
    )
    restore_dir = archive.restore_lines(unordered_df)
    assert read_text(restore_dir.removeprefix("file:")) == [str(n) for n in range(20)]


def test_small_dump_files_are_packed_into_few_partitions(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "dump", **{f"f{n}": document(n) for n in range(60)}
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        parts_df = dump.read_dump_parts(spark, input_dir)
    assert parts_df.filter("NOT broken").count() == 60
    assert len(parts_df.inputFiles()) <= spark.sparkContext.defaultParallelism
