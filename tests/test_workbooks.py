import html
import io
import re
import subprocess
import sys
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boutbook.functions.text import normalize_header
from boutbook.plans.intake import validate_uploads
from boutbook.quality.workbooks import inspect_headers
from boutbook.queries.quality import workbook_intake_report
from boutbook.queries.sheet import normalize_headers
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import uploads
from tests.support.workbooks import build_zip_archive, build_workbook

VALID_WORKBOOK = build_workbook([["Wt", "Match ID"], [125, 1], ["HWT", 2]])
# Deliberately invalid synthetic files, keyed by expected validation status.
INVALID_WORKBOOKS = {
    "unreadable": [
        b"",
        b"wt\n125",
        VALID_WORKBOOK[:-40],
        VALID_WORKBOOK.replace(b"HWT", b"XXX"),
        build_zip_archive({"a": ""}),
    ],
    "header_collision": [build_workbook([["Year", "year "], [1, 2]])],
    "missing_wt": [
        build_workbook([["wt."], [1]]),
        build_workbook([[], ["wt"], [1]]),
        build_workbook([]),
    ],
}


def test_validate_uploads_flags_duplicates_and_quarantines_invalid_files(
    spark, tmp_path
):
    files = {
        5: VALID_WORKBOOK,
        3: VALID_WORKBOOK,
        6: build_workbook([["wt"]]),
        7: b"",
        8: INVALID_WORKBOOKS["header_collision"][0],
    }
    report_df = validate_uploads(uploads(spark, files), str(tmp_path))

    assert collect_sorted_tuples(
        report_df, "workbook_id", "status", "data_rows", "duplicate_of"
    ) == [
        (3, "ok", 2, None),
        (5, "ok", 2, 3),
        (6, "ok", 0, None),
        (7, "unreadable", None, None),
        (8, "header_collision", 1, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_tuples(quarantine_df, "workbook_id", "content") == [
        (7, b""),
        (8, files[8]),
    ]


def test_inspect_headers_assigns_first_matching_action(spark):
    headers = ["Year", " WT", None, "year ", "Weight", "W  First", "L Name Key", 7]
    headers_df = inspect_headers(uploads(spark, {1: build_workbook([headers]), 2: b""}))
    assert collect_sorted_tuples(
        headers_df, "position", "raw_header", "header", "action"
    ) == [
        (1, "Year", "year", "collision"),
        (2, " WT", "wt", "weight_source"),
        (4, "year ", "year", "collision"),
        (5, "Weight", "weight", "replaced"),
        (6, "W  First", "w__first", "dropped"),
        (7, "L Name Key", "l_name_key", "kept"),
        (8, "7", "7", "dropped"),
    ]


def parse_workbook_naively(content: bytes) -> dict[int, dict[str, str]] | None:
    """Return cell text by row and column letters (naive reference parser for standard uploads)."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    sheet_num = re.search(r'r:id="rId(\d+)"', parts["xl/workbook.xml"])[1]
    rows = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(?:<f>.*?</f>)?(.*?)</c>'
    for column, row_num, cell_type, xml in re.findall(
        cell_pattern, parts[f"xl/worksheets/sheet{sheet_num}.xml"], re.S
    ):
        text = re.sub(
            "<.*?>", "", shared_strings[int(xml[3:-4])] if cell_type == "s" else xml
        )
        if text:
            row = rows.setdefault(int(row_num), {})
            row[column] = "NA" if cell_type in ("b", "e") else html.unescape(text)
    return rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")
