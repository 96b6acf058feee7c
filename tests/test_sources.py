"""Test the readers for each source format. The malformed lines are synthetic test data."""

from math import nan

import pytest

from entrymart import schemas
from entrymart.plans.deliveries import ingest_airport_files, ingest_city_files
from entrymart.sources.codelist import parse_code_list
from entrymart.sources.delimited import city_format
from entrymart.sources.inputs import read_code_list
from entrymart.sources.records import resolve_record_source, read_extracts
from entrymart.sources.text_lines import read_text_lines
from tests import dirty_tables
from tests.compare import assert_rows
from tests.samples import airport_line, city_line, delivery, numbered_lines, records


def test_section_spans_first_mention_to_next_semicolon(spark):
    text = "0 = 'before' ;\n; x = I94MODE = 'cut'\n 01 = ' Air '\n9 = 'a = b'\n2 = Sea ; 3 = 'after'\nI94MODE 4 = again"
    expected = [
        ("I94MODE", 2, "I94MODE", "cut"),
        ("I94MODE", 3, "01", "Air"),
        ("I94MODE", 5, "2", "Sea"),
    ]
    assert_rows(parse_code_list(numbered_lines(spark, text)), expected)


def test_unterminated_sections_overlap_and_extend_to_end_of_file(spark):
    entries_df = parse_code_list(numbered_lines(spark, "I94VISA\n1 = A\nI94RES\n2 = B"))
    assert_rows(
        entries_df,
        [("I94VISA", 2, "1", "A"), ("I94VISA", 4, "2", "B"), ("I94RES", 4, "2", "B")],
    )


def test_reads_code_list_from_single_text_file(spark, tmp_path):
    (tmp_path / "labels.sas").write_bytes(dirty_tables.CODE_LIST.encode())
    entries_df = parse_code_list(read_code_list(spark, str(tmp_path / "labels.sas")))
    assert_rows(
        entries_df, parse_code_list(numbered_lines(spark, dirty_tables.CODE_LIST))
    )

    (tmp_path / "other.sas").write_text("I94MODE")
    with pytest.raises(ValueError, match="holds several"):
        read_code_list(spark, str(tmp_path))


def test_code_list_does_not_split_lines_on_bare_carriage_return(spark, tmp_path):
    (tmp_path / "labels.sas").write_bytes(b"I94MODE\r\n1 =\r'Air'\r\n2 = 'Sea'")
    entries_df = parse_code_list(read_code_list(spark, str(tmp_path / "labels.sas")))
    assert_rows(entries_df, [("I94MODE", 2, "1", "Air"), ("I94MODE", 3, "2", "Sea")])


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 200)]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (name, line_no, line)
        for name in ("a.txt", "b.txt")
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(read_text_lines(spark, str(tmp_path)), expected)


def test_city_ingest_tolerates_malformed_lines(spark, tmp_path):
    lines = [
        city_line("Alder"),
        "",
        "  ",
        city_line('"A;B"', total="1,250"),
        " Short;x",
        city_line("#Long") + ";x",
    ]
    for name in ("1.csv", "2.csv"):
        (tmp_path / name).write_text("\n".join([city_line("Header"), *lines, ";" * 11]))
    cities_df = ingest_city_files(spark, str(tmp_path)).select(
        "city", "total_population", "count"
    )
    assert_rows(
        cities_df,
        [
            ("Alder", 100, 30),
            ("A;B", None, 30),
            (" Short", None, None),
            ("#Long", 100, 30),
        ],
    )


@pytest.mark.parametrize("header", ["", "  ", "\t", "First"])
def test_skips_only_first_line_as_header_regardless_of_content(
    spark, configure, tmp_path, header
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "1.csv").write_bytes(f"{header}\nFirst\r\nSecond\nThird\n".encode())
    assert_rows(
        ingest_city_files(spark, str(tmp_path)).select("city"),
        [("First",), ("Second",), ("Third",)],
    )


def test_tabs_control_characters_and_escaped_quotes_are_parsed_as_data(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        'header\n\t\nx\x1fy;\x00\n"say ""a;b""";""\n"open;end\n'
    )
    expected = [("\t", None), ("x\x1fy", "\x00"), ('say "a;b"', None), ('"open', "end")]
    assert_rows(
        ingest_city_files(spark, str(tmp_path)).select("city", "state"), expected
    )


def test_airport_ingest_accepts_custom_delimiter_and_overwrites_dimension(
    spark, tmp_path
):
    source_path = tmp_path / "airports.csv"
    target_path = str(tmp_path / "dim_airport")
    line = airport_line("K1", elevation="high").replace(";", "|")
    source_path.write_text(f"header\n{line}\n")
    columns = ["ident", "elevation_ft", "continent", "state_code", "longitude"]
    assert_rows(
        ingest_airport_files(spark, str(source_path), target_path).select(columns),
        [(line, None, None, None, None)],
    )
    dimension_df = ingest_airport_files(spark, str(source_path), target_path, "|")
    assert_rows(dimension_df.select(columns), [("K1", None, "NA", "CA", "-118.25")])


def test_readers_tolerate_oversized_line_from_missing_newlines(spark, tmp_path):
    oversized_line = ";".join([city_line("Alder")] * 5000) + ";" * 4_940_000
    (tmp_path / "1.csv").write_text(f"header\n{oversized_line}")
    assert_rows(ingest_city_files(spark, str(tmp_path)).select("city"), [("Alder",)])
    malformed_df = city_format().faulty_lines(delivery(spark, "1.csv", oversized_line))
    assert_rows(
        malformed_df.select("field_count", "fault"), [(5_000_000, "too_many_fields")]
    )


def test_classifies_malformed_lines(spark):
    lines = [
        city_line('"A;B"'),
        ";" * 11,
        " ",
        "a,b,c",
        city_line("A") + ";",
        city_line("A", total=2**31),
    ]
    malformed_df = (
        city_format()
        .faulty_lines(delivery(spark, "1.csv", *lines))
        .select("line_no", "field_count", "fault")
    )
    assert_rows(
        malformed_df,
        [(5, 1, "too_few_fields"), (6, 13, "too_many_fields"), (7, 12, "bad_number")],
    )


@pytest.mark.parametrize("raw_format", ["json", "orc", "csv"])
def test_record_source_prefers_parquet_and_falls_back_to_raw_extracts(
    spark, tmp_path, raw_format
):
    parquet_path = str(tmp_path / "parquet")
    raw_path = str(tmp_path / "raw")
    records_df = records(
        spark, {"i94bir": nan, "occup": ' "é", '}, {"cicid": None, "admnum": 2**62 + 1}
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    records_df.write.save(
        raw_path, raw_format, header=True, escape='"', **whitespace_options
    )
    source = resolve_record_source(spark, parquet_path, raw_path, raw_format)
    assert source.kind == "raw"
    assert_rows(source.records, records_df)

    records_df.limit(1).write.parquet(parquet_path)
    source = resolve_record_source(spark, parquet_path, raw_path, raw_format)
    assert (source.kind, source.records.count()) == ("parquet", 1)


def test_converted_extracts_are_conformed_to_declared_schema(spark, tmp_path):
    records_df = records(spark, {"cicid": 6, "admnum": 66643185000})
    converted_df = records_df.selectExpr(
        "1 AS surplus", "* EXCEPT (cicid, admnum)", "double(cicid)", "double(admnum)"
    )
    converted_df.write.parquet(str(tmp_path / "records"))
    actual_df = resolve_record_source(spark, str(tmp_path / "records")).records
    assert actual_df.schema == schemas.RECORDS
    assert_rows(actual_df, records_df)


def test_missing_sources_and_unknown_formats_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError,
        match="neither the Parquet location .*nowhere nor the raw extracts",
    ):
        resolve_record_source(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "absent")
        )
    with pytest.raises(ValueError, match="Unknown raw format 'xls'"):
        read_extracts(spark, str(tmp_path), "xls")
