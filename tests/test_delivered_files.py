"""Tests for reading CSV files and workbooks from disk. All files, including the corrupt ones, are synthetic."""

import contextlib
import csv
import io
import random

import pytest

from rollmark.sources import queries, xlsx
from rollmark.sources.csv_types import infer_column_types, read_csv_inferred
from rollmark.sources.delivery import Delivery, open_delivery
from rollmark.sources.layout import rejected_files
from rollmark.sources.results_csv import decode_results
from rollmark.sources.tables import ASSESSMENT_FILES, table_path
from rollmark.sources.workbooks import decode_enrollment
from tests import samples
from tests.comparison import assert_rows
from tests.samples import CSV_HEADER, SHEET_HEADER, RawCell, make_workbook, write_files

EDGE_CASE_CSV_ROWS = [
    *[
        (
            "plain.csv",
            "01E001105",
            "A",
            "D",
            "School",
            "ELA",
            "03",
            "All",
            None,
            None,
            20.5,
            10.0,
            7.0,
        )
    ]
    * 2,
    (
        "reordered (2).csv",
        "28E270105",
        " two\r\nlines\n\n\U0001f3eb ",
        'O"Hare, East',
        "School",
        "Mathematics",
        "08",
    )
    + (None, None, -1.5, None, None, None),
    (
        "reordered (2).csv",
        "02I002105",
        "#1",
        "a\\b",
        "School",
        "ELA",
        "04",
        "All",
        None,
        None,
        None,
        5.0,
        None,
    ),
    (
        "ragged+[1]%20.csv",
        "03I003105",
        "C",
        "D",
        "School",
        "ELA",
        "05",
        "All",
        None,
        None,
        2.0,
        1.0,
        3.0,
    ),
]
EDGE_CASE_CSV_REJECTS = [
    ("csv", "ragged+[1]%20.csv", "bad_records", 5),
    ("csv", "renamed.csv", "bad_header", None),
    ("csv", "repeated_header.csv", "bad_header", None),
    ("csv", "blank_lines.csv", "unreadable", None),
    ("csv", "empty.csv", "unreadable", None),
]


@pytest.fixture(params=["loose", "bundled"])
def csv_files(request, spark, settings, tmp_path):
    """Yield a Delivery factory, with Spark's input partition size set far below the file sizes."""

    def make_delivery(files: dict[str, str]) -> Delivery:
        folder = write_files(tmp_path / "drop [1]", files)
        if request.param == "bundled":
            bundled = [
                {"file_name": name, "file_text": text} for name, text in files.items()
            ]
            folder = table_path(
                samples.write_tables(tmp_path, assessment_files=bundled),
                ASSESSMENT_FILES,
            )
        return open_delivery(spark, folder)

    with settings(
        {
            "spark.sql.files.maxPartitionBytes": 3001,
            "spark.sql.files.openCostInBytes": 1,
        }
    ):
        yield make_delivery


def test_edge_case_csv_files_produce_expected_rows_and_rejects(csv_files):
    decoded = decode_results(csv_files(samples.EDGE_CASE_CSV_FILES))
    assert_rows(decoded.rows(), EDGE_CASE_CSV_ROWS)
    assert_rows(rejected_files(decoded.rejects()), EDGE_CASE_CSV_REJECTS)
    bad_records = decoded.rejects().filter("reason = 'bad_records'").select("record")
    assert_rows(
        bad_records, [("short,row",), ("short,row",), (" ",), ('""',), (",,,,,,,,,,",)]
    )


def test_csv_writer_output_round_trips(csv_files):
    rng = random.Random(3)
    fragments = ['"', '""', ",", "\n", "\r\n", " ", "\\", "é", "03", "x" * 40]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(7)]
        for _ in range(80)
    ]
    rows.append(["long", "line\n" * 200, *"abcde"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [CSV_HEADER.split(","), *([*row, 1, 2, 3] for row in rows)]
    )

    expected = [
        ("a.csv", *(field or None for field in row), None, None, 2.0, 1.0, 3.0)
        for row in rows
    ]
    assert_rows(
        decode_results(csv_files({"a.csv": buffer.getvalue()})).rows(), expected
    )


def test_unescaped_quote_does_not_affect_subsequent_records(csv_files):
    names = ['5" PIPE' if i in (2, 6, 9) else f"S{i}" for i in range(60)]
    files = csv_files(
        {
            "a.csv": samples.make_results_csv(
                [{**samples.result("1"), "school_name": name} for name in names]
            )
        }
    )
    assert_rows(
        decode_results(files).rows().select("school_name"), [(name,) for name in names]
    )


def test_unescaped_quotes_and_multiline_fields_parse_consistently_across_file_sizes(
    csv_files,
):
    rng = random.Random(4)
    raw_to_parsed = {
        '5" PIPE': '5" PIPE',
        'a""b"': 'a"b"',
        '"two\nlines"': "two\nlines",
        '"x,""\r\n"': 'x,"\r\n',
        "é": "é",
    }
    records = [
        rng.choices(list(raw_to_parsed), k=rng.choice([7, 7, 7, 6, 8]))
        for _ in range(120)
    ]
    files = {}
    for size in (1, 7, len(records)):
        for start in range(0, len(records), size):
            lines = [
                ",".join([*fields, "1", "2", "3"])
                for fields in records[start : start + size]
            ]
            files[f"{size} {start}.csv"] = rng.choice(["\n", "\r\n"]).join(
                [CSV_HEADER, *lines]
            )

    decoded = decode_results(csv_files(files)).once()
    rows = [
        (*map(raw_to_parsed.get, fields), None, None, 2.0, 1.0, 3.0)
        for fields in records
        if len(fields) == 7
    ]
    rejects = [
        (",".join([*fields, "1", "2", "3"]),) for fields in records if len(fields) != 7
    ]
    assert_rows(decoded.rows().drop("file_name"), rows * 3)
    assert_rows(decoded.rejects().select("record"), rejects * 3)


def test_oversized_file_error_includes_file_name(spark, tmp_path, settings):
    folder = write_files(
        tmp_path, {"huge.csv": samples.make_results_csv(samples.EXAMPLE_RESULTS)}
    )
    with settings({"spark.sql.sources.binaryFile.maxLength": 100}), pytest.raises(
        Exception, match="huge.csv"
    ):
        decode_results(open_delivery(spark, folder)).rows().collect()


def test_hidden_files_are_reported_as_rejects(spark, tmp_path):
    files = dict.fromkeys(
        ["a.csv", "_b.csv", ".c.csv"], samples.make_results_csv(samples.EXAMPLE_RESULTS)
    )
    rejects = decode_results(
        open_delivery(spark, write_files(tmp_path / "drop [1]", files))
    ).rejects()
    assert_rows(
        rejects.select("file_name", "reason"),
        [("_b.csv", "hidden_name"), (".c.csv", "hidden_name")],
    )


def test_long_quoted_field_does_not_cause_stack_overflow(spark, tmp_path):
    name = 'a"\n' * 100_000
    escaped = name.replace('"', '""')
    folder = write_files(
        tmp_path, {"a.csv": f'{CSV_HEADER}\n1,"{escaped}",D,School,ELA,03,All,1,2,3'}
    )
    assert (
        decode_results(open_delivery(spark, folder)).rows().first().school_name == name
    )


def test_type_inference_widens_to_double_and_keeps_codes_as_strings(csv_files):
    files = csv_files(
        {
            "a.csv": "grade,code,n,x,blank\n03,28E270105,0,1,\n10,28E270106,-7,2,\n1,2\n11,1,,2.5,\n"
        }
    )
    expected = [
        ("grade", "string", 3, 0),
        ("code", "string", 3, 0),
        ("n", "bigint", 2, 1),
        ("x", "double", 3, 0),
    ]
    assert_rows(
        infer_column_types(files).drop("file_name", "column_no"),
        [*expected, ("blank", "empty", 0, 3)],
    )


def test_read_csv_inferred_preserves_codes(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "a.csv": 'grade,full.code,n,x,name\n03,01E001105,1,1,"a ""b"", c"\n10,01E001110,2,2.5,\n'
        },
    )
    df = read_csv_inferred(spark, folder)
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "string",
        "bigint",
        "double",
        "string",
    ]
    assert_rows(
        df, [("03", "01E001105", 1, 1.0, 'a "b", c'), ("10", "01E001110", 2, 2.5, None)]
    )


def test_cells_parse_identically_with_inline_and_shared_strings(spark, tmp_path):
    rich_text_cell = RawCell(
        ' t="inlineStr"><is><r><t>01</t></r><r><t>I001 </t></r><rPh><t>hint</t></rPh></is>'
    )
    typed_cells = [
        RawCell(' t="b"><v>1</v>'),
        RawCell(' t="e"><v>#N/A</v>'),
        RawCell(' t="str"><f>A1</f><v>7</v>'),
    ]
    rows = [
        ["School Name", *SHEET_HEADER, "AS GR 11"],
        [
            "A",
            rich_text_cell,
            "105",
            "-",
            None,
            RawCell("><v>1.5E1</v>"),
            *typed_cells,
            9,
        ],
        [],
        [None, RawCell(">"), ""],
        ["Total"],
        [None, 10203, 5.5],
    ]
    folder = write_files(
        tmp_path,
        {
            "inline.xlsx": make_workbook(rows),
            "shared.xlsx": make_workbook(rows, shared=True),
        },
    )
    expected = [
        (2, "01I001 ", 105.0, None, None, 15.0, None, None, 7.0, None, None, 9.0, None),
        (5, *[None] * 12),
        (6, "10203", 5.5, *[None] * 10),
    ]
    assert_rows(
        decode_enrollment(open_delivery(spark, folder)).rows().drop("file_name"),
        expected * 2,
    )


def test_rows_and_cells_without_addresses_are_numbered_sequentially():
    content = make_workbook([["a", "b"], [1, "x"]], addresses=False)
    assert xlsx.read_sheet(content, samples.SHEET)[2] == {
        1: (xlsx.NUMBER, "1"),
        2: (xlsx.TEXT, "x"),
    }


def test_invalid_workbooks_are_fully_rejected_without_blocking_valid_ones(
    spark, tmp_path
):
    row = ["01I001", 105, 1, 2, 3, 4, 5, 6]
    valid_workbook = make_workbook([SHEET_HEADER, row])
    files = {
        "good.xlsx": valid_workbook,
        "header_only.xlsx": make_workbook([SHEET_HEADER]),
        "cut_off.xlsx": valid_workbook[: len(valid_workbook) // 2],
        "empty.xlsx": b"",
        "broken_late.xlsx": make_workbook([SHEET_HEADER, row, [RawCell("><v>")]]),
        "renamed_sheet.xlsx": make_workbook(
            [SHEET_HEADER, row], sheet="School totals by grade"
        ),
        "renamed_column.xlsx": make_workbook([["District", *SHEET_HEADER[1:]], row]),
        "repeated_column.xlsx": make_workbook([[*SHEET_HEADER, "GR 03"]]),
        "late_header.xlsx": make_workbook([[], SHEET_HEADER, row]),
    }
    decoded = decode_enrollment(open_delivery(spark, write_files(tmp_path, files)))
    assert_rows(decoded.rows().select("file_name"), [("good.xlsx",)])
    assert dict(
        rejected_files(decoded.rejects()).select("file_name", "reason").collect()
    ) == {
        **dict.fromkeys(
            ["cut_off.xlsx", "empty.xlsx", "broken_late.xlsx"], "unreadable"
        ),
        "renamed_sheet.xlsx": "missing_sheet",
        **dict.fromkeys(
            ["renamed_column.xlsx", "repeated_column.xlsx", "late_header.xlsx"],
            "bad_header",
        ),
    }


def test_fuzzed_workbooks_raise_only_corrupt_file_errors():
    content = make_workbook([SHEET_HEADER, ["01I001", 105]], shared=True)
    rng = random.Random(5)
    for _ in range(3000):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        with contextlib.suppress(*xlsx.CORRUPT_FILE_ERRORS):
            xlsx.read_sheet(bytes(corrupted), samples.SHEET)


def test_strict_mode_error_includes_file_and_sheet_names(spark, tmp_path):
    files = [
        {
            "file_name": "other.xlsx",
            "file_bytes": make_workbook([SHEET_HEADER], sheet="Totals"),
        }
    ]
    with pytest.raises(
        Exception, match="other.xlsx has no sheet 'School Totals by Grade'"
    ):
        queries.scan_workbooks(
            spark,
            samples.write_tables(tmp_path, enrollment_workbooks=files),
            strict=True,
        ).collect()


@pytest.mark.parametrize("query", [queries.scan_results_csv, queries.scan_workbooks])
def test_missing_folder_error_includes_path(spark, tmp_path, query):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        query(spark, str(tmp_path / "nowhere"))
