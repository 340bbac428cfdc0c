"""Test the source readers on small, synthetic files and pages, including malformed input."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, substring_index, transform

from pharmalake.sources.archives import explode_block_lines, read_text_blocks
from pharmalake.sources.constants import constant_rows
from pharmalake.sources.delimited import Layout
from pharmalake.sources.fixed_width import (
    Field,
    parse_field_widths,
    parse_fixed_width,
    parse_sas_input_fields,
)
from pharmalake.sources.landed import api_responses, landed_lines
from pharmalake.sources.markup import parse_html, text_of
from pharmalake.sources.pages import element_text, select_elements, select_first_table
from pharmalake.sources.responses import extract_xml_elements
from pharmalake.sources.sheets import Sheet
from pharmalake.sources.text_files import WINDOWS_1252, land_files, read_numbered_lines
from tests.builders import lines, table, make_zip
from tests.comparison import to_multiset, collect_multiset


def test_malformed_lines_are_rejected_with_reason(spark):
    layout = Layout("things", ("a", "b", "c"), required=("a",))
    raw_lines = [
        "A,B,C",
        '1,"x, ""y""",',
        '2,"",5/8" pin',
        "3,short",
        '4,b,"cut, off',
        "",
        ",b,c",
        '5,"x"y,c',
        "6,b,c,d",
    ]
    lines_df = lines(spark, "things", raw_lines)
    assert collect_multiset(layout.records(lines_df)) == to_multiset(
        [("1", 'x, "y"', None), ("2", "", '5/8" pin')]
    )
    assert dict(layout.rejects(lines_df).select("line_no", "problem").collect()) == {
        4: "wrong number of fields",
        5: "broken quoting",
        6: "wrong number of fields",
        7: "no a",
        8: "broken quoting",
        9: "wrong number of fields",
    }


@pytest.mark.parametrize("separator", [",", "|", "\t", "~"])
def test_records_round_trip_through_csv_module(spark, separator):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,|\t~"\\é', k=rng.randrange(5))) for _ in "abc"]
        for _ in range(300)
    ]
    records.append(['"' * 20_000, "x" * 200_000, separator])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="\n").writerows(records)
    lines_df = lines(spark, "things", buffer.getvalue().splitlines())
    parsed_df = Layout("things", ("a", "b", "c"), separator, header_line=0).records(
        lines_df
    )
    assert collect_multiset(parsed_df) == to_multiset(
        [field or None for field in record] for record in records
    )


def test_quotes_are_literal_when_quoting_is_disabled(spark):
    layout = Layout("things", ("a", "b"), "|", quoted=False)
    assert collect_multiset(
        layout.records(lines(spark, "things", ["A|B", '"x|""']))
    ) == to_multiset([('"x', '""')])


def test_sheet_column_names_come_from_each_file_header(spark):
    first_file = [
        "Title,,,",
        " Site ID ,,City (main),Unnamed: 3",
        "1,x,Aville,y",
        ",x,,y",
        "cut,short",
    ]
    second_file = ["Title,,,", "City (main),Site ID,Beds,", "Btown,2,40,"]
    df = Sheet("sites", header_line=2, expected=("site_id", "state")).rows(
        lines(spark, "sites", first_file, second_file)
    )
    assert df.columns == ["city_main", "site_id", "beds", "state"]
    assert collect_multiset(df) == to_multiset(
        [("Aville", "1", None, None), ("Btown", "2", "40", None)]
    )


def test_sheet_loads_all_columns_from_files_of_any_width(spark):
    wide_file = [
        ",".join(f"Column {n}" for n in range(44)),
        ",".join(map(str, range(44))),
        "too,short",
    ]
    narrow_files = [
        [f"Column 1,Own {n},Column 1", f"first,{n},second"] for n in range(120)
    ]
    sheet = Sheet("sites", header_line=1)
    lines_df = lines(spark, "sites", wide_file, ['"broken header', "x"], *narrow_files)
    df = sheet.rows(lines_df)
    assert len(df.columns) == 44 + 120
    assert collect_multiset(
        df.select("column_1", "column_43", "own_119")
    ) == to_multiset(
        [("1", "43", None), ("first", None, "119"), *[("first", None, None)] * 119]
    )
    assert collect_multiset(
        sheet.rejects(lines_df).select("file_name", "line_no")
    ) == to_multiset([("file_1", 3), ("file_2", 2)])


def test_fixed_width_fields_are_measured_in_characters(spark):
    lines_df = lines(spark, "things", ["ab cd rest ", "éé çç", "   ", "x"])
    parsed_df = parse_fixed_width(lines_df, parse_field_widths("a:3 b:3 c:*"))
    assert collect_multiset(parsed_df) == to_multiset(
        [("ab", "cd", "rest"), ("éé", "çç", None), ("x", None, None)]
    )


def test_parses_layout_from_sas_program():
    program = "INPUT @1      DUID      7.0\n      @8      DUPERSID $10.0\n;"
    assert parse_sas_input_fields(program) == [
        Field("duid", 1, 7),
        Field("dupersid", 8, 10),
    ]


def test_line_numbers_are_preserved_across_file_splits(
    spark, tiny_partitions, tmp_path
):
    line_counts = {"large.txt": 900, "small.txt": 3}
    for name, count in line_counts.items():
        (tmp_path / name).write_bytes(
            "".join(f"{n} “é”\r\n" for n in range(1, count + 1)).encode(WINDOWS_1252)
        )
    numbered_df = read_numbered_lines(spark, str(tmp_path), "things", WINDOWS_1252)
    actual_df = numbered_df.select(
        substring_index("file_name", "/", -1), "line_no", "line_text"
    )
    assert collect_multiset(actual_df) == to_multiset(
        (name, n, f"{n} “é”")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    )


def test_land_files_overwrites_dataset_unless_add_is_set(lake, tmp_path):
    def land(
        name: str, text: str, dataset: str = "things", add: bool = False
    ) -> list[str]:
        (tmp_path / name).write_text(text)
        land_files(lake, f"{tmp_path}/{name}", dataset, add=add)
        return sorted(row.line_text for row in lake.compute(landed_lines).collect())

    land("other.txt", "other", dataset="others")
    land("a.txt", "1")
    assert land("a.txt", "2") == ["2", "other"]
    assert land("b.txt", "3") == ["3", "other"]
    assert land("c.txt", "4", add=True) == ["3", "4", "other"]
    assert land("c.txt", "5", add=True) == ["3", "5", "other"]


def read_archived_lines(spark, directory):
    lines_df = explode_block_lines(
        read_text_blocks(spark, str(directory)), col("block").cast("string")
    )
    return collect_multiset(
        lines_df.select(substring_index("file_name", "/", -1), "line_no", "line_text")
    )


def test_reads_text_files_from_nested_zips(spark, tmp_path):
    inner_zip = make_zip(
        {
            "a.txt": b"one\r\n\r\nthree",
            "deeper.zip": make_zip({"b.TXT": b"four\n"}),
            "notes.pdf": b"%PDF",
        }
    )
    (tmp_path / "with space.zip").write_bytes(
        make_zip({"inner.zip": inner_zip, "c.txt": b"five", "readme.md": b"no"})
    )
    assert read_archived_lines(spark, tmp_path) == to_multiset(
        [
            ("a.txt", 1, "one"),
            ("a.txt", 2, ""),
            ("a.txt", 3, "three"),
            ("b.TXT", 1, "four"),
            ("c.txt", 1, "five"),
        ]
    )


def test_line_numbers_are_preserved_across_zipped_file_blocks(spark, tmp_path):
    rng = random.Random(6)
    raw_lines = ["é" * rng.choice([0, 0, 1, 2, 9]) for _ in range(40_000)] + [
        "x" * 50_000,
        "",
    ]
    (tmp_path / "large.zip").write_bytes(
        make_zip({"a.txt": "".join(f"{text}\r\n" for text in raw_lines)})
    )
    assert read_archived_lines(spark, tmp_path) == to_multiset(
        ("a.txt", n, text) for n, text in enumerate(raw_lines, 1)
    )


def test_parse_html_infers_missing_end_tags():
    page = parse_html("<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</b></ul><p>f<p>g")
    assert [text_of(item) for item in page.iter("li")] == ["abc", "b", "c", "de"]
    assert [text_of(paragraph) for paragraph in page.iter("p")] == ["f", "g"]


def test_select_elements_distinguishes_missing_id_from_empty_element(spark):
    html = {
        "full": "<div id=x><li> a &amp; <b>b</b><!-- no --></div><li>out",
        "empty": "<p id='x'>",
        "none": "<li>a",
    }
    pages_df = constant_rows(
        spark, [*html.items(), ("failed", None)], "url string, html string"
    )
    texts_df = select_elements(pages_df, {"items": ("x", "li")}).select(
        "url", transform("items", element_text)
    )
    assert dict(texts_df.collect()) == {
        "full": [" a & b"],
        "empty": [],
        "none": None,
        "failed": None,
    }


def test_reads_only_first_html_table(spark):
    pages_df = constant_rows(
        spark,
        [("<table><tr><th>a<th>b<tr><td>1</table><table><tr><td>2</table>",)],
        "html string",
    )
    assert select_first_table(pages_df).first().table_rows == [["a", "b"], ["1"]]


def test_malformed_xml_responses_yield_no_rows(spark):
    payloads = [
        '<n:r xmlns:n="urn:x"><n:v k="1">a</n:v></n:r>',
        "<r><v>readable</v><v>cut of",
        "",
        None,
    ]
    responses_df = table(
        spark,
        api_responses,
        "source response",
        *(("tags", payload) for payload in payloads),
    )
    assert extract_xml_elements(responses_df, "tags", "v").collect() == [
        ({"k": "1"}, "a")
    ]
