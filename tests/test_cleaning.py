import logging

import pytest

from boutbook.operators import cleaning
from boutbook.operators.corrections import correct_cells, prepare_sheet
from boutbook.plans.intake import report_unusable_corrections
from boutbook.queries import sheet as sheet_queries
from boutbook.queries.inputs import Inputs
from boutbook.sources.corrections import ARCHIVE_CORRECTIONS, read_corrections
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.rows import bout, corrections, create_raw_sheet


def create_single_row_df(spark, *headers):
    return (
        spark.range(1)
        .selectExpr(*(f"' Cell {n}'" for n in range(len(headers))))
        .toDF(*headers)
    )


def test_clean_sheet_preserves_column_order_and_does_not_add_missing_columns(
    spark, caplog
):
    sheet_df = create_single_row_df(
        spark, "Notes.1", " W First ", "WEIGHT", "Wt", "l_name_key", "a`b"
    )
    with caplog.at_level(logging.INFO, "boutbook"):
        cleaned_df = cleaning.clean_sheet(sheet_df)
    assert collect_sorted_tuples(cleaned_df) == [("cell 1", "cell 3", "cell 4")]
    assert cleaned_df.columns == ["w_first", "weight", "l_name_key"]
    assert "Dropped columns: notes.1, wt, a`b" in caplog.text


@pytest.mark.parametrize(
    "headers, complaint",
    [(("wt", "Year", "year "), "collide.*year"), (("weight",), "no wt")],
)
def test_clean_sheet_rejects_invalid_layout(spark, headers, complaint):
    with pytest.raises(cleaning.SheetLayoutError, match=complaint):
        cleaning.clean_sheet(create_single_row_df(spark, *headers))


def test_normalization_and_corrections_are_idempotent(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    assert_same_rows(cleaning.normalize_sheet(inputs.normalized()), inputs.normalized())
    corrected_df = inputs.corrected()
    assert_same_rows(
        correct_cells(corrected_df, inputs.table("corrections")), corrected_df
    )


def test_latest_valid_correction_applies_verbatim_to_all_rows_of_match(spark):
    sheet_df = create_raw_sheet(
        spark, bout(1, w_seed=4.0, l_seed=5.0), bout(1), bout(2), bout(None)
    )
    corrections_df = corrections(
        spark,
        (8, 1, "w_seed", "0"),
        (2, 1, "w_seed", "9"),
        (9, 1, "w_seed", "third"),
        (3, 1, "l_seed", None),
        (4, 1, "w_last", " St. John "),
        (5, 2, "W_LAST", "x"),
        (6, 77, "w_last", "x"),
    )
    corrected_df = prepare_sheet(sheet_df, corrections_df)
    assert collect_sorted_tuples(
        corrected_df, "match_id", "w_seed", "l_seed", "w_last", "w_name"
    ) == [
        (1, 0.0, None, " St. John ", "ann|St. John"),
        (1, 0.0, None, " St. John ", "ann|St. John"),
        (2, None, None, "lee", "ann|lee"),
        (None, None, None, "lee", "ann|lee"),
    ]


def test_unusable_corrections_are_reported(spark, tmp_path, caplog):
    corrections_df = corrections(
        spark,
        (1, 1, "wt", "125"),
        (2, 1, "l_seed", "2,5"),
        (3, 1, "l_seed", None),
        (
            4,
            1,
            "l_last",
            "",
        ),
    )
    report_df = report_unusable_corrections(corrections_df, str(tmp_path))
    assert collect_sorted_tuples(report_df, "seq", "fault") == [
        (1, "bad_column"),
        (2, "bad_value"),
    ]
    assert "2 corrections are unusable" in caplog.text


def test_archive_corrections_apply_in_order_and_user_file_takes_precedence(
    spark, tmp_path
):
    corrections_path = tmp_path / "fixes.csv"
    corrections_path.write_text(
        "seq,rule_name,match_id,column_name,value\n-5,seed,24395,w_seed,\n"
    )
    sheet_df = create_raw_sheet(spark, *map(bout, (33, 10470, 19904, 24395)))
    corrected_df = prepare_sheet(
        sheet_df, read_corrections(spark, str(corrections_path), with_archive=True)
    )
    columns = ("w_wrestler_id", "l_wrestler_id", "w_seed", "l_seed", "l_name")
    assert collect_sorted_tuples(corrected_df, "match_id", *columns) == [
        (33, 49064.0, 1.5, None, None, "bo|kim"),
        (10470, 40911.0, 104486.0, None, None, "bo|kim"),
        (19904, None, 101375.0, None, None, "bo|st. john"),
        (24395, None, None, None, 0.0, "bo|kim"),
    ]


@pytest.mark.parametrize(
    "query, rule",
    [
        (sheet_queries.fix_surname, "surname"),
        (sheet_queries.fix_missing_id, "missing_id"),
        (sheet_queries.fix_nickname, "nickname"),
        (sheet_queries.fix_short_name, "short_name"),
        (sheet_queries.fix_shared_ids, "shared_id"),
        (sheet_queries.fix_seeds, "seed"),
    ],
)
def test_single_rule_updates_only_targeted_cells(spark, tmp_path, query, rule):
    sheet_df = create_raw_sheet(
        spark,
        bout(1),
        *map(bout, {correction[1] for correction in ARCHIVE_CORRECTIONS}),
    )
    sheet_df.write.parquet(str(tmp_path / "raw_matches.parquet"))
    corrections_df = corrections(spark, (1, 1, "w_seed", "3"), (2, 1, "l_seed", "4"))
    corrections_df.selectExpr(
        "seq",
        f"if(seq = 1, '{rule}', 'other') AS rule_name",
        "match_id",
        "column_name",
        "value",
    ).write.parquet(str(tmp_path / "corrections.parquet"))

    expected = {
        row.match_id: row.asDict() for row in cleaning.clean_sheet(sheet_df).collect()
    }
    for rule_name, match_id, column, value in (
        *ARCHIVE_CORRECTIONS,
        (rule, 1, "w_seed", "3"),
    ):
        if rule_name == rule:
            expected[match_id][column] = float(value) if value[0].isdigit() else value
    assert {
        row.match_id: row.asDict() for row in query(spark, str(tmp_path)).collect()
    } == expected
