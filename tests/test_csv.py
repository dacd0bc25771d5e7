import csv

import pytest

from boutbook.schemas import DOUBLE, LONG, TEXT, record
from boutbook.sources.csv import read_csv, write_csv
from boutbook.sources.tables import create_local_dataframe
from tests.support.compare import collect_sorted_tuples

SCHEMA = record(front=TEXT, place=LONG, number=DOUBLE, back=TEXT)
# Synthetic values, each of which fails to round-trip in at least one CSV dialect.
TEXTS = [
    *(
        "a\rb",
        "a\r\nb",
        "\n",
        "x\r",
        " ",
        "\t",
        " a,b ",
        '"',
        '""',
        'q"x,',
        "\\",
        'a\\"',
        "#x",
    ),
    *("NA", "null", "\\N", "a\x00b", "\N{ZERO WIDTH NO-BREAK SPACE}é\N{WRESTLERS}"),
    "long " * 9_000,
]
NUMBERS = [0.1 + 0.2, 40_000_000.5, -1e-300, 2.0**70, 2.0**63, -7.0]


def records(csv_dir):
    all_rows = []
    for part_path in sorted(csv_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == SCHEMA.names
        all_rows += rows
    return all_rows


def test_values_round_trip_through_spark_and_python_csv_readers(spark, tmp_path):
    rows = [
        (text, 2**62 + n, NUMBERS[n % 6], text)
        for n, text in enumerate([*TEXTS, "", None])
    ]
    df = create_local_dataframe(spark, rows, SCHEMA)

    assert collect_sorted_tuples(write_csv(df, str(tmp_path))) == collect_sorted_tuples(
        df
    )
    parsed_rows = [
        (front, int(place), float(n), back)
        for front, place, n, back in records(tmp_path)
    ]
    assert sorted(parsed_rows) == sorted(
        (front or "", *middle, back or "") for front, *middle, back in rows
    )


def test_plain_export_writes_missing_values_as_empty_and_overwrites_output(
    spark, tmp_path
):
    write_csv(
        create_local_dataframe(spark, [("old", 1, 1.0, "old")], SCHEMA), str(tmp_path)
    )
    df = create_local_dataframe(spark, [("", None, float("nan"), None)], SCHEMA)

    assert collect_sorted_tuples(
        write_csv(df, str(tmp_path), keep_empty_text=False)
    ) == [(None,) * 4]
    (part_path,) = tmp_path.glob("*.csv")
    assert part_path.read_text() == "front,place,number,back\n,,,\n"


def test_writes_large_id_without_scientific_notation(spark, tmp_path):
    write_csv(
        create_local_dataframe(spark, [("a", 1, 40_000_001.0, "b")], SCHEMA),
        str(tmp_path),
    )
    assert records(tmp_path) == [["a", "1", "40000001.0", "b"]]


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    content = "front,place,number,back\r\na,1,2.5,b\r\nc,2,,\r\n"
    (tmp_path / "saved.csv").write_bytes(content.encode("utf-8-sig"))
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path), SCHEMA)) == [
        ("a", 1, 2.5, "b"),
        ("c", 2, None, None),
    ]


@pytest.mark.parametrize(
    "content",
    ["back,place,number,front\na,1,1,b\n", "front,place,number,back\na,x,1,b\n"],
)
def test_read_fails_on_header_mismatch_or_malformed_value(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_splits_large_partition_into_multiple_files(spark, tmp_path):
    assert write_csv(spark.range(0, 250_001, 1, 1), str(tmp_path)).count() == 250_001
    assert len(list(tmp_path.glob("*.csv"))) == 2
