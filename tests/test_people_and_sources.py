"""Test jobs that match sheet records to registered persons and to other sources."""

from math import nan

import pytest
from boutbook.queries import merges, model
from boutbook.sources.scratch import OUTPUT_SETTING
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import BASE_TIMESTAMP, bout
from tests.support.workbooks import build_workbook


def test_wrestler_resolves_to_best_matching_person_within_school_and_year_range(ask):
    people = {
        "p": (" ANN", "Lée"),
        "q": ("Anne", "Lée"),
        "r": ("Bo", "Kim"),
        "s": ("", "Kim"),
    }
    expected = {
        ("Ann Lée North", 2001): ("exact", 1, "p"),
        ("Ann Lée North", 2002): ("none", 0, None),
        ("Ann Lée South", 2000): ("none", 0, None),
        ("Ann Lee North", 1999): ("near", 1, "p"),
        ("A Lée North", 2000): ("near", 2, None),
        ("Boris Kim North", 2000): ("near", 1, "r"),
        ("Jo Kim North", 2000): ("near", 1, "r"),
        ("Bo Kmi North", 2000): ("none", 0, None),
        ("Bob Kimm North", 2000): ("none", 0, None),
    }
    rows = [bout(1, wrestler, year=year, l_first=" ") for wrestler, year in expected]
    result_df = ask(
        merges.find_registered_persons,
        *rows[:5],
        sheet_supplement=rows[4:],
        app_person=[(person_id, *name) for person_id, name in people.items()],
        app_role=[(f"as {person_id}", person_id, "coach") for person_id in people],
        app_participant=[
            (person_id, f"as {person_id}", "n", 2000) for person_id in people
        ]
        * 2,
        app_school=[("n", "NORTH ")],
    )
    assert {
        (" ".join(row[:3]).title(), row.year): row[5:] for row in result_df.collect()
    } == expected


def create_uploads_df(*rows):
    """Return upload table records for a single workbook containing the given rows."""
    header = list({name: None for row in rows for name in row})
    return [
        (
            1,
            "",
            BASE_TIMESTAMP,
            build_workbook([header, *(list(map(r.get, header)) for r in rows)]),
        )
    ]


def extract_bout_facts(row: dict) -> tuple[tuple, dict] | None:
    """Return the row's bout key and its values keyed by (fact, wrestler), or None if invalid."""
    row = {
        name: v.lower().strip() if isinstance(v, str) else v for name, v in row.items()
    }
    row = {
        name: value
        for name, value in row.items()
        if value == value and value not in ("", None)
    }
    if (
        row.get("type") == "fall"
        and row.get("min") in range(60)
        and row.get("sec") in range(60)
    ):
        row["fall_time"] = 60 * row["min"] + row["sec"]
    try:
        names = {
            side: row[f"{side}_first"] + "|" + row[f"{side}_last"] for side in "wl"
        }
        event = row.get("tournament_name") or row["sex"] + " " + row["div"]
        key = (event, row["year"], row.get("wt") or row["weight_class"], row["round"])
    except KeyError:
        return None
    facts = {
        ("winner", ""): names["w"],
        ("type", ""): row.get("type", row.get("result_type")),
    }
    facts["fall_time", ""] = row.get("fall_time")
    for fact in ("score", "school", "seed"):
        facts |= {
            (fact, name): row.get(f"{side}_{fact}") for side, name in names.items()
        }
    return (
        ((*key, *sorted(names.values())), facts) if names["w"] != names["l"] else None
    )


def test_consolidation_quarantines_ties_ignored_rows_and_rejected_files(
    spark, ask, configure, tmp_path
):
    configure({OUTPUT_SETTING: f"{tmp_path}/out"})
    consolidated_df = ask(
        merges.consolidate_sources,
        *[bout(1, w_seed=1, w_score=9, l_score=-0.0)] * 3,
        bout(2, type="MAJ", l_score=nan, l_school=" "),
        bout(3, l_last=None),
        bout(4, loser="Ann Lee South"),
        workbooks=create_uploads_df(bout(5, w_seed=2, l_seed=4, l_score=0)),
        host_workbooks=[(1, "cut off", BASE_TIMESTAMP, b"PK")],
    )
    key = ("w d1", 2000, "125", "qf", "ann|lee", "bo|kim")
    facts = ("ann|lee", "dec", None, "north", None, 7, "south", 4, 0)
    assert collect_sorted_tuples(consolidated_df) == [
        (*key, *facts, "sheet,workbooks", "seed_a")
    ]

    def read_output(name, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/*/{name}").selectExpr(*columns)
        )

    assert read_output("review", "fact", "value", "sources") == [
        ("seed_a", "1.0", "sheet"),
        ("seed_a", "2.0", "workbooks"),
    ]
    ignored_rows = read_output(
        "ignored_rows", "get_json_object(cells, '$.match_id')", "reason"
    )
    assert ignored_rows == [("3", "incomplete_bout"), ("4", "same_name")]
    assert read_output("rejected_files", "upload_table", "status") == [
        ("host_workbooks", "unreadable")
    ]
