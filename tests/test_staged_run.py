import json
import re
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from boutbook import cli
from boutbook.operators.cleaning import SheetLayoutError
from boutbook.plans import staged_run
from boutbook.plans.linking import link_sheet
from boutbook.plans.staged_run import (
    PARTICIPANTS,
    STEPS,
    RunJournal,
    RunSettings,
    StagedRun,
)
from boutbook.queries.catalog import load_equivalent_sql
from boutbook.queries.runs import resume_run, run_match_sheet, stage_snapshots
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.rows import bout, corrections, create_raw_sheet
from tests.support.workbooks import build_workbook


@pytest.fixture
def settings(spark, tmp_path):
    sheet_path = str(tmp_path / "sheet")
    corrections_path = str(tmp_path / "fixes")
    rows = [
        bout(1, w_first=" "),
        bout(2, w_first=None),
        bout(3, l_seed=2.0, notes="a\r\nb"),
    ]
    create_raw_sheet(spark, *rows).write.parquet(sheet_path)
    corrections(spark, (1, 3, "w_school", "")).write.parquet(corrections_path)
    return RunSettings(
        sheet_path, str(tmp_path / "out"), corrections_path, input_format="parquet"
    )


@pytest.fixture
def written_plans(configure, monkeypatch):
    """Capture each written table's physical plan by directory name, with auto-broadcast off."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    plans = {}

    def capture_plan(write):
        def wrapper(writer, path):
            plans[Path(path).name] = get_physical_plan(writer._df)
            write(writer, path)

        return wrapper

    for fmt in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, fmt, capture_plan(getattr(DataFrameWriter, fmt))
        )
    return plans


def count_scans(*plans: str) -> Counter:
    """Count the scans in the physical plans by file or directory name."""
    paths = re.findall(r"InMemoryFileIndex\(1 paths\)\[(.*?)\]", "".join(plans))
    return Counter(Path(path).name for path in paths)


def make_edge_case_bouts() -> list[dict]:
    # Synthetic surnames that a CSV round trip could confuse with each other, null or CSV syntax.
    surnames = (
        None,
        "",
        " ",
        '""',
        'a"b',
        "a,b",
        "a\\",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "a\0b",
        "\ufeffa",
    )
    seeds = (float("nan"), float("inf"), -0.0, 0.0, 0.1, 1e22)
    return [
        *(bout(match_id, w_last=surname) for match_id, surname in enumerate(surnames)),
        *(bout(None, loser="Cy Fox East", l_seed=seed) for seed in seeds),
        *(bout(50), bout(50), bout(50, w_school=None), {}),
    ]


def files(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("snapshot_format", ["csv", "parquet"])
def test_run_resumed_after_each_step_matches_direct_run(
    spark, settings, tmp_path, snapshot_format
):
    expected = link_sheet(
        spark, settings.input_path, settings.corrections_path, str(tmp_path / "direct")
    )
    StagedRun(spark, replace(settings, snapshot_format=snapshot_format)).advance(
        STEPS[0]
    )
    create_raw_sheet(spark, bout(99)).write.mode("overwrite").parquet(
        settings.input_path
    )

    for step in STEPS[1:]:
        mtimes_before = files(settings.output_dir)
        run = StagedRun.from_record(spark, settings.output_dir)
        run.advance(step)
        assert mtimes_before.items() < files(settings.output_dir).items()

    assert_same_rows(run.snapshot(STEPS[-1]), expected.matches)
    assert_same_rows(run.snapshot(PARTICIPANTS), expected.participants)
    assert run.record.outputs[PARTICIPANTS]["rows"] == expected.participant_count == 5
    mtimes_before = files(settings.output_dir)
    StagedRun.from_record(spark, settings.output_dir).advance()
    assert files(settings.output_dir) == mtimes_before


def test_stage_snapshots_scans_sheet_and_each_snapshot_once(ask, written_plans):
    report_df = ask(stage_snapshots, bout(1), bout(2, w_seed=1.0))
    scan_counts = count_scans(*written_plans.values(), get_physical_plan(report_df))
    tables = [
        "raw_matches.parquet",
        *(f"{name}_results" for name in (*STEPS, PARTICIPANTS)),
    ]
    assert {name: scan_counts[name] for name in tables} == dict.fromkeys(tables, 1)


def test_resume_run_scans_cleans_and_builds_name_keys_once(ask, written_plans):
    assert ask(resume_run, bout(1), bout(2, w_seed=1.0)).count() == 4
    assert count_scans(*written_plans.values())["raw_matches.parquet"] == 1
    for call, step in (("lower(", "prep"), ("concat(", "create_name")):
        assert [name for name, plan in written_plans.items() if call in plan] == [
            f"{step}_results"
        ]


@pytest.mark.parametrize("rows", [[], make_edge_case_bouts()], ids=["empty", "odd"])
def test_stage_snapshots_matches_sql_for_empty_and_edge_case_sheets(
    ask, tmp_path, rows
):
    report_df = ask(
        stage_snapshots, *rows, corrections=[(1, "by hand", 50, "l_last", "")]
    )
    assert_same_rows(
        report_df, run_sql(str(tmp_path), load_equivalent_sql(stage_snapshots))
    )


def test_rereading_snapshots_between_steps_does_not_change_results(
    spark, settings, tmp_path
):
    create_raw_sheet(spark, *make_edge_case_bouts()).write.mode("overwrite").parquet(
        settings.input_path
    )
    chained_settings = replace(settings, output_dir=str(tmp_path / "chained"))
    runs = StagedRun(spark, chained_settings, on_read=lambda name, df: df), StagedRun(
        spark, settings
    )
    for run in runs:
        run.advance()
    for name in (*STEPS, PARTICIPANTS):
        assert_same_rows(*(run.snapshot(name) for run in runs))


def test_step_is_not_marked_complete_when_write_fails(spark, settings, monkeypatch):
    with monkeypatch.context() as patch:
        error_expr = raise_error(lit("lost disk")).cast("string")
        patch.setattr(
            staged_run, "with_name_keys", lambda df: df.withColumn("w_name", error_expr)
        )
        with pytest.raises(Exception, match="lost disk"):
            StagedRun(spark, settings).advance()

    assert (
        RunJournal(spark, settings.output_dir).current().last_completed_step
        == "manual_edits"
    )
    assert StagedRun.from_record(spark, settings.output_dir).advance().count() == 6


def test_changed_settings_require_reset_then_overwrite_snapshots(
    spark, settings, tmp_path
):
    StagedRun(spark, settings).advance("prep")
    new_settings = replace(settings, input_path=str(tmp_path / "other"))
    create_raw_sheet(spark, bout(99)).write.parquet(new_settings.input_path)
    with pytest.raises(ValueError, match="other settings"):
        StagedRun(spark, new_settings)

    RunJournal(spark, settings.output_dir).reset()
    with pytest.raises(FileNotFoundError):
        StagedRun.from_record(spark, settings.output_dir)
    assert collect_sorted_tuples(
        StagedRun(spark, new_settings).advance("prep"), "match_id"
    ) == [(99,)]


def test_copied_run_resumes_in_new_directory(spark, settings, tmp_path):
    StagedRun(spark, settings).advance(STEPS[0])
    mtimes_before = files(settings.output_dir)
    copied_dir = shutil.copytree(settings.output_dir, tmp_path / "copy")

    assert StagedRun.from_record(spark, str(copied_dir)).advance("prep").count() == 3
    assert files(settings.output_dir) == mtimes_before


def test_missing_weight_column_fails_before_writing_output(spark, tmp_path):
    create_raw_sheet(spark, bout(1)).drop("wt").write.parquet(str(tmp_path / "sheet"))
    with pytest.raises(SheetLayoutError):
        link_sheet(spark, str(tmp_path / "sheet"), None, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_run_resume_status_and_reset(spark, tmp_path, capsys):
    def run_cli(*args):
        cli.main([*args, "--output", str(tmp_path / "out")], spark)
        return capsys.readouterr().out

    input_path = tmp_path / "results.xlsx"
    row = bout(19422, w_name_key="Key", l_wrestler_id_filled=7.5, mat=3)
    input_path.write_bytes(build_workbook([list(row), list(row.values())]))
    options = ["--archive-corrections", "--extra-columns", "mat int"]

    run_output = run_cli("run", "-i", str(input_path), *options, "--through", "prep")
    assert json.loads(run_output)["last_completed_step"] == "prep"
    assert run_cli("resume") == run_cli("status")
    linked_df = StagedRun.from_record(spark, str(tmp_path / "out")).snapshot(STEPS[-1])
    assert collect_sorted_tuples(linked_df, "w_name", "l_name", "w_name_key") == [
        ("ann|lee", "joey|kim", "key")
    ]
    assert (
        collect_sorted_tuples(linked_df, "l_wrestler_id_filled") == [(7.5,)]
        and "l_name_key" not in linked_df.columns
    )
    run_cli("reset")
    assert run_cli("status").startswith("No run")


def test_cli_query_writes_result_alongside_exported_files(spark, small_dir, tmp_path):
    cli.main(
        ["query", "participant_export", "-i", small_dir, "-o", str(tmp_path)], spark
    )
    assert not spark.read.parquet(str(tmp_path / "participant_export")).isEmpty()
    assert list(tmp_path.glob("participants-*/part-*.csv"))
