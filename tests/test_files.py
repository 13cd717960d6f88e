"""Test CSV and workbook I/O with files written by this library and by other programs."""

import csv
import gzip
import io
import random
import zipfile
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow import schemas
from stockflow.functions.text import blanks_to_null
from stockflow.plans import intake
from stockflow.schemas import CARDS, DATE, DOUBLE, LOCAL_TIME, LONG, TEXT, columns
from stockflow.scratch import row_count
from stockflow.sources import inputs, xlsx
from stockflow.sources.delimited import _split_size_threshold, csv_writer, read_csv
from stockflow.sources.extracts import Extracts
from stockflow.sources.workbooks import (
    read_workbook_columns,
    read_workbooks,
    write_workbooks,
)
from tests.awkward import NOISE_STRINGS
from tests.builders import configured, create_df, largest_partition_share
from tests.compare import assert_same_rows
from tests.metrics import measured

NOTES_SCHEMA = columns(n=LONG, note=TEXT)


def write_csv(path, rows, encoding="utf-8", **dialect):
    with open(path, "w", encoding=encoding, newline="") as stream:
        csv.writer(stream, delimiter=";", **dialect).writerows(rows)


@pytest.fixture(params=["file://", "viewfs://mounts/all"])
def scheme(request, spark):
    """Provide two URI prefixes: one that Arrow supports and one that only Hadoop supports."""
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounts.link./all", "file:///"
    )
    return request.param


@pytest.fixture(params=[None, 1], ids=["whole", "split"])
def read(request, spark, scattered):
    """Yield a notes CSV reader that uses either one task per file or small input splits."""
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield lambda folder, **options: read_csv(
            spark, str(folder), NOTES_SCHEMA, split_above=request.param, **options
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL, csv.QUOTE_NOTNULL]
)
def test_reads_external_csv_losslessly(read, tmp_path, line_end, quoting):
    notes = list(
        enumerate(
            a + b + c or None
            for a in NOISE_STRINGS
            for b in NOISE_STRINGS
            for c in NOISE_STRINGS[:5]
        )
    )
    rows = [
        ("", "note", "n"),
        ("x", "unnumbered", None),
        *((0, note, n) for n, note in notes),
    ]
    write_csv(
        tmp_path / "a.csv", rows, "utf-8-sig", lineterminator=line_end, quoting=quoting
    )
    assert_same_rows(read(tmp_path), [*notes, (None, "unnumbered")])


def test_tickets_round_trip_through_csv(spark, awkward, tmp_path):
    csv_writer(awkward.tickets.repartition(3), quote_all=True).save(
        str(tmp_path / "out")
    )
    df = inputs.read_tickets(spark, str(tmp_path / "out"))
    assert_same_rows(df, blanks_to_null(awkward.tickets))


def test_legacy_encoding(spark, read, tmp_path):
    input_df = create_df(
        spark, NOTES_SCHEMA, "n note", (1, ' Ёлки; "№5" '), (2, "a😀b")
    )
    csv_writer(input_df.coalesce(1), inputs.LEGACY_ENCODING).save(str(tmp_path / "out"))
    assert "Ёлки".encode("cp1251") in next(tmp_path.glob("out/*.csv")).read_bytes()
    notes = read(tmp_path / "out", encoding=inputs.LEGACY_ENCODING)
    assert_same_rows(notes, [(1, ' Ёлки; "№5" '), (2, "a?b")])


def test_unparseable_field_becomes_null_without_affecting_others(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [("N", "Note"), ("many", "kept"), (2, "")])
    assert_same_rows(
        read_csv(spark, str(tmp_path), NOTES_SCHEMA), [(None, "kept"), (2, None)]
    )


def test_missing_column_in_any_csv_file_raises(read, tmp_path):
    write_csv(tmp_path / "bad.csv", [("n", "remark"), (1, "x")])
    with pytest.raises(ValueError, match="lacks the columns"):
        read(tmp_path)
    write_csv(tmp_path / "a larger file.csv", [("n", "note"), *[(1, "x")] * 50])
    with pytest.raises(Exception, match="header"):
        read(tmp_path).collect()


def test_preserves_row_order_across_split_and_unsplit_files(spark, tmp_path):
    notes = [(n, "a\n" * (n % 4) + "b") for n in range(600)]
    for name, rows in {
        "1.csv": notes[:2],
        "2.csv": notes[2:-2],
        "3.csv": notes[-2:],
    }.items():
        write_csv(tmp_path / name, [NOTES_SCHEMA.names, *rows])
    df = read_csv(
        spark, str(tmp_path), NOTES_SCHEMA, position="row_no", split_above=1000
    )
    assert df.orderBy("row_no").drop("row_no").collect() == notes


@pytest.mark.parametrize(("cores", "splits"), [(8, False), (40, False), (4000, True)])
def test_split_threshold_depends_on_parallelism(spark, monkeypatch, cores, splits):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    assert (_split_size_threshold(spark, [2**31] * 3) < 2**31) == splits


# The malformed files in these tests are synthetic.
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_bare_quotes_blank_lines_and_quoted_cr(read, tmp_path, line_end):
    parsed_values = {
        'disk 5" wide': 'disk 5" wide',
        '"ends in\r"': "ends in\r",
        '"a;\n\n""b"': 'a;\n\n"b',
    }
    notes = list(enumerate([*parsed_values] * 120))
    lines = ["n;note", *(f"{n};{cell}" + line_end * (n % 5 == 0) for n, cell in notes)]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    df = read(tmp_path, position="row_no").orderBy("row_no").drop("row_no")
    assert df.collect() == [(n, parsed_values[cell]) for n, cell in notes]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_read_matches_unsplit_read_with_random_quotes(
    spark, scattered, tmp_path, line_end
):
    tokens = random.Random(0).choices(["a", '"', '"', ";", " ", line_end, "ё"], k=6000)
    header = ";".join(["note", "n", *"x" * 60])
    (tmp_path / "a.csv").write_bytes(
        f'{header}{line_end}{"".join(tokens)}x"{line_end}'.encode()
    )
    unsplit_rows = read_csv(spark, str(tmp_path), columns(note=TEXT, n=TEXT)).collect()
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        split_df = read_csv(
            spark, str(tmp_path), columns(note=TEXT, n=TEXT), split_above=1
        )
    assert len(unsplit_rows) > 300
    assert_same_rows(split_df, unsplit_rows)


def test_detects_columns_and_line_endings_per_file(read, tmp_path):
    write_csv(
        tmp_path / "1 [new].csv", [("n", "note"), (1, "one")], lineterminator="\n"
    )
    write_csv(
        tmp_path / "2.csv",
        [("note", "extra", "n"), ("two", "x", 2)],
        lineterminator="\r\n",
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"n;note\r\n3;three\r\n"))
    (tmp_path / "4.csv").touch()
    df = read(tmp_path, position="row_no").orderBy("row_no").drop("row_no")
    assert df.collect() == [(1, "one"), (2, "two"), (3, "three")]


@pytest.mark.parametrize(
    "content", [b"n;note\n1;a;b\n", b'n;note\r\n1;"a\n2";;b\r\n3;c\r']
)
def test_row_with_extra_fields_raises(read, tmp_path, content):
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(Exception, match="longer than its header"):
        read(tmp_path).collect()


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ('n;note\n1;"open\n2;x\n', "has an unpaired quote"),
        ("n;other\n1;x\n", "lacks the columns"),
    ],
)
def test_split_file_with_unclosed_quote_or_missing_column_raises(
    spark, tmp_path, content, error
):
    (tmp_path / "good.csv").write_text("n;note\n1;a sound and longer file\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(ValueError, match=f"bad.csv.*{error}"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA, split_above=1).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "rest", ['1;"open\n2;x\n', '\n"1;open\n2;x', '1;"cut ""off""', '1;"']
)
def test_unclosed_quote_raises_in_split_and_unsplit_reads(
    read, tmp_path, rest, line_end
):
    content = f"n;note\n0;sound\n{rest}".replace("\n", line_end)
    (tmp_path / "bad.csv").write_bytes(content.encode())
    with pytest.raises(Exception, match="bad.csv has an unpaired quote"):
        read(tmp_path).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_accepts_balanced_quotes_at_buffer_boundaries_and_eof(
    spark, tmp_path, line_end
):
    num_rows, row = 100_000, f'{line_end}"1;";""";"'
    for offset in range(len(row)):
        content = f"n;note{line_end}0;x{'x' * offset}{line_end}{row * num_rows}"
        (tmp_path / f"{offset}.csv").write_bytes(content.encode())
    counts = (
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)
        .filter("n IS NULL")
        .groupBy("note")
        .count()
    )
    assert counts.collect() == [('";', num_rows * len(row))]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parses_multiline_header(spark, tmp_path, line_end):
    header = ["unneeded;\n" + 'wordy "title"\r\n' * 300, "N", "the\nnote"]
    rows = [header, ("x", 1, "one"), ("", 2, "two")]
    write_csv(tmp_path / "a.csv", rows, "utf-8-sig", lineterminator=line_end)
    notes = read_csv(spark, str(tmp_path), NOTES_SCHEMA, aliases={"note": "the note"})
    assert_same_rows(notes, [(1, "one"), (2, "two")])


@pytest.mark.parametrize("position", [None, "row_no"])
def test_mixed_line_endings_match_stdlib_csv_reader(
    spark, scattered, tmp_path, position
):
    rng, expected = random.Random(1), []
    alphabet = ["a", "ё", " ", '"', ";", "\\", "\n", "\r\n", "\r"]

    def generate_cell(alphabet_size):
        value = "".join(rng.choices(alphabet[:alphabet_size], k=rng.randint(0, 3)))
        is_unquoted = (
            not set(value) & set(";\r\n") and value[:1] != '"' and rng.random() < 0.8
        )
        return value if is_unquoted else '"' + value.replace('"', '""') + '"'

    line_ending_sets = [["\n"], ["\r"], ["\r\n"], ["\n", "\r\n"], ["\n", "\r\n", "\r"]]
    for file_index, (alphabet_size, line_endings) in enumerate(
        product([2, 4, 8, 9], line_ending_sets)
    ):
        records = [
            ";".join(generate_cell(alphabet_size) for _ in range(rng.randint(0, 3)))
            for _ in range(120)
        ]
        lines = [""] * (file_index % 3) + ["a;b;c", *records]
        text = "".join(
            line + rng.choice(line_endings) for line in lines
        ) + generate_cell(alphabet_size)
        (tmp_path / f"{file_index:02}.csv").write_bytes(text.encode())
        _, *rows = filter(
            None, csv.reader(io.StringIO(text, newline=""), delimiter=";")
        )
        expected += [
            tuple(value or None for value in [*row, "", ""][:3]) for row in rows
        ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_csv(
            spark, str(tmp_path), columns(a=TEXT, b=TEXT, c=TEXT), position=position
        )
        if position:
            assert df.orderBy(position).drop(position).collect() == expected
        else:
            assert_same_rows(df, expected)


@pytest.mark.parametrize("line_end", ["\r\n", "\r"])
def test_handles_line_ending_change_late_in_file(spark, tmp_path, line_end):
    content = "n;note\n" + "1;early\n" * 20_000 + f"2;late{line_end}" * 2
    (tmp_path / "a.csv").write_bytes(content.encode())
    counts = read_csv(spark, str(tmp_path), NOTES_SCHEMA).groupBy("n", "note").count()
    assert_same_rows(counts, [(1, "early", 20_000), (2, "late", 2)])


@pytest.mark.parametrize(
    ("cell", "is_split"),
    [('"a;""b"', True), ('""', True), ('"a\nb"', False), ('"a\n"', False)],
)
def test_valid_file_is_read_in_place_and_split_unless_multiline(
    spark, tmp_path, cell, is_split
):
    (tmp_path / "a.csv").write_bytes(("n;note\n" + f'"1";{cell};\r\n' * 500).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        notes = read_csv(spark, str(tmp_path), NOTES_SCHEMA)
        assert notes.inputFiles() == [(tmp_path / "a.csv").as_uri()]
        assert (largest_partition_share(notes) < 1) == is_split
        assert notes.count() == 500


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_embedded_line_endings_do_not_trigger_file_rewrite(spark, tmp_path, line_end):
    notes = list(
        enumerate(["a\rb", 'c\n"\n\n;\rd', "plain", "\r\n\r \n", '\n""\re'] * 60)
    )
    write_csv(tmp_path / "a.csv", [NOTES_SCHEMA.names, *notes], lineterminator=line_end)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        df = read_csv(spark, str(tmp_path), NOTES_SCHEMA)
    assert df.inputFiles() == [(tmp_path / "a.csv").as_uri()]
    assert df.collect() == notes


def test_handles_special_characters_in_filenames_across_filesystems(
    spark, tmp_path, scheme
):
    contents = {
        "ё 100% [a].csv": b"n;note\n1;a\n",
        "b+c#.csv": b'n;note\r\n2;"b\n"\r\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        read_csv(spark, f"{scheme}{tmp_path}", NOTES_SCHEMA), [(1, "a"), (2, "b\n")]
    )


def test_unclosed_quote_in_header_raises(spark, tmp_path):
    (tmp_path / "bad.csv").write_text('n;"note\n1;x\n')
    with pytest.raises(ValueError, match="bad.csv has an unpaired quote"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)


def test_extract_with_missing_column_raises(spark, awkward, tmp_path):
    awkward.sales.drop("expense_cnt").write.parquet(
        str(tmp_path / "stored_sales.parquet")
    )
    with pytest.raises(ValueError, match="lacks the columns.*expense_cnt"):
        Extracts(spark, str(tmp_path)).sales.collect()


def test_extract_row_count_uses_parquet_footers(spark, awkward, tmp_path):
    awkward.sales.repartition(3).write.parquet(str(tmp_path / "stored_sales.parquet"))
    with measured(spark) as metrics:
        count = row_count(Extracts(spark, str(tmp_path)).sales)
    assert (count, metrics.jobs) == (awkward.sales.count(), 0)


@pytest.mark.parametrize("without_job", [200, 0])
def test_column_missing_from_one_parquet_file_raises(
    spark, awkward, tmp_path, monkeypatch, scheme, without_job
):
    monkeypatch.setattr("stockflow.sources.footers.FOOTERS_WITHOUT_JOB", without_job)
    extracts = Extracts(spark, f"{scheme}{tmp_path}/ё 1")
    table_path = f"{tmp_path}/ё 1/stored_sales.parquet"
    awkward.sales.repartition(20).write.partitionBy("expense_type").parquet(table_path)
    assert extracts.sales.count() == awkward.sales.count()
    awkward.sales.drop("expense_type", "vsp").limit(1).write.parquet(
        f"{table_path}/expense_type=7"
    )
    with pytest.raises(
        ValueError, match=r"expense_type=7.* lacks the columns \['vsp'\]"
    ):
        extracts.sales.collect()


def test_exports_with_source_headers_are_ordered_by_filename_and_line(spark, tmp_path):
    def write_export(name, *versions):
        rows = [
            (ticket_id, "", "", "", status, "", "", "")
            for ticket_id, status in versions
        ]
        write_csv(tmp_path / name, [inputs.TICKET_HEADERS.values(), *rows])

    write_export("2020-02 b.csv", ("R1", "third"))
    write_export(
        "2020-01 a.csv",
        ("R2", "first"),
        ("R1", "first"),
        ("R1", "second"),
        ("R2", "second"),
    )
    tickets = inputs.read_tickets(spark, str(tmp_path), numbered=False)
    assert tickets.columns == schemas.TICKET_EXPORT.names
    latest_df = intake.get_latest_versions(tickets).select("id", "status")
    assert_same_rows(latest_df, [("R1", "third"), ("R2", "second")])


@settings(max_examples=200)
@given(
    st.lists(
        st.text(min_size=1) | st.text("_x0D\r\x01", min_size=1), min_size=1, max_size=5
    )
)
def test_arbitrary_text_round_trips_through_workbook(texts):
    content = xlsx.build_workbook({"a": [["header"], *([text] for text in texts)]})
    assert [text for (text,) in xlsx.Workbook(content).records(0, list)] == texts


def test_next_column_letters():
    cases = {"": "A", "A": "B", "Z": "AA", "AZ": "BA", "CY": "CZ", "ZZ": "AAA"}
    assert {letters: xlsx.next_column_letters(letters) for letters in cases} == cases


def test_typed_rows_round_trip_through_multiple_workbooks(spark, tmp_path):
    schema = columns(n=LONG, code=TEXT, cards=CARDS, km=DOUBLE, dt=DATE, at=LOCAL_TIME)
    rows = [
        (
            2**53 + 1,
            " 007",
            Decimal("1.50"),
            1e-7,
            date(2020, 2, 29),
            datetime(2020, 3, 8, 2, 30),
        ),
        (None, None, None, 0.1, date(1899, 1, 1), None),
        (3, "ё", None, None, None, datetime(2020, 1, 1)),
    ]
    folder = tmp_path / "new folder"
    input_df = create_df(spark, schema, " ".join(schema.names), *rows).coalesce(1)
    write_workbooks(input_df, str(folder), rows_per_workbook=2)
    assert len(list(folder.glob("*.xlsx"))) == 2
    assert_same_rows(read_workbooks(spark, str(folder), schema, "Sheet1"), rows)
    with pytest.raises(FileExistsError):
        write_workbooks(input_df, str(folder))


def test_parses_cell_types_written_by_spreadsheet_programs():
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/sharedStrings.xml": f"<sst {xmlns}><si><r><t>ri</t></r><r><t>ch</t></r>"
        "<rPh><t>hint</t></rPh></si></sst>",
        "xl/styles.xml": f'<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd.mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f"<worksheet {xmlns}><sheetData><row><c><v>0</v></c></row>"
        '<row><c s="1"/></row><row><c t="s"><v>0</v></c><c s="1"><v>1.5</v></c>'
        '<c s="2"><v>1.2E3</v></c><c t="e"><v>#N/A</v></c>'
        '<c r="F3" t="str"><f>A1</f><v>sum</v></c><c t="d"><v>2020-04-01T00:00:00</v></c>'
        "</row></sheetData></worksheet>",
    }
    template = zipfile.ZipFile(io.BytesIO(xlsx.build_workbook({"a  ": []})))
    buffer = io.BytesIO()
    workbook_xml = template.read("xl/workbook.xml")
    parts["xl/workbook.xml"] = workbook_xml.replace(
        b"<sheets>", b'<workbookPr date1904="1"/><sheets>'
    )
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in template.namelist():
            archive.writestr(name, parts.get(name, template.read(name)))
    records = xlsx.Workbook(buffer.getvalue()).records("a  ", lambda _: "ABCDEFG")
    assert [*records] == [
        ["rich", "1904-01-02 12:00:00", "1200", None, None, "sum", "2020-04-01"]
    ]


@pytest.fixture
def workbooks(tmp_path):
    sheets = {
        "1.xlsx": [["n", "extra", "note"], [1, "x", "one"], [None, "x", "gap"]],
        "2.xlsx": [["Note ", "n"], ["two", 2]],
    }
    for name, rows in sheets.items():
        (tmp_path / name).write_bytes(
            xlsx.build_workbook({"Cover": [["x"]], "Data": rows})
        )
    (tmp_path / "~$1.xlsx").write_text("the lock file of an open workbook")
    return str(tmp_path)


@pytest.mark.parametrize("sheet", ["Data", 1])
def test_detects_column_order_per_workbook(spark, workbooks, sheet):
    df = read_workbooks(spark, workbooks, NOTES_SCHEMA, sheet, position="row_no")
    sorted_df = df.orderBy("row_no").drop("row_no")
    assert sorted_df.collect() == [(1, "one"), (None, "gap"), (2, "two")]


def test_reads_only_required_workbook_parts():
    class CountingBytesIO(io.BytesIO):
        fetched = 0

        def read(self, size=-1):
            data = super().read(size)
            self.fetched += len(data)
            return data

    filler_rows = [[random.Random(seed).random()] for seed in range(20_000)]
    stream = CountingBytesIO(
        xlsx.build_workbook({"Noise": filler_rows, "Data": [["note"], ["one"]]})
    )
    assert [*xlsx.Workbook(stream).records("Data", list)] == [["one"]]
    assert stream.fetched < len(stream.getvalue()) / 50


def test_loads_full_workbook_content_only_when_tasks_cannot_open_path(
    spark, workbooks, written_plans, scheme
):
    assert read_workbooks(spark, scheme + workbooks, NOTES_SCHEMA, "Data").count() == 3
    assert ("content#" in "".join(written_plans)) == scheme.startswith("viewfs")


def test_reads_columns_by_letter(spark, workbooks):
    df = read_workbook_columns(
        spark, workbooks, NOTES_SCHEMA, {"C": "note", "B": "n"}, "Data"
    )
    assert_same_rows(df, [(None, "one"), (None, "gap"), (2, None)])


@pytest.mark.parametrize(
    "header", [b'<row r="1"></row>', b""], ids=["empty", "left out"]
)
def test_blank_header_does_not_drop_data_rows(header):
    template = zipfile.ZipFile(
        io.BytesIO(xlsx.build_workbook({"a": [[], ["one"], ["two"]]}))
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in template.namelist():
            archive.writestr(
                name, template.read(name).replace(b'<row r="1"></row>', header)
            )
    assert [*xlsx.Workbook(buffer.getvalue()).records(0, lambda _: "A")] == [
        ["one"],
        ["two"],
    ]


@pytest.mark.parametrize(
    ("sheet", "error"), [("data", "No sheet"), (2, "No sheet"), (0, "lacks")]
)
def test_missing_sheet_or_header_raises_with_filename(spark, workbooks, sheet, error):
    with pytest.raises(Exception, match=rf"\.xlsx: .*{error}"):
        read_workbooks(spark, workbooks, NOTES_SCHEMA, sheet).collect()


def test_parses_date_cells_in_courier_report(spark, tmp_path):
    rows = [inputs.URGENT_SHEET_HEADERS.values(), ["R1", date(2020, 4, 1), 2000]]
    (tmp_path / "report.xlsx").write_bytes(xlsx.build_workbook({"Sheet1": rows}))
    parcels = intake.parse_courier_parcels(
        inputs.read_urgent_sheet(spark, str(tmp_path), numbered=False)
    )
    assert_same_rows(
        parcels.select("id", "dt", "delivery_cnt"), [("R1", date(2020, 4, 1), 100)]
    )
