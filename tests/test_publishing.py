import json
import random

import pytest

from boutbook.operators.brackets import as_json, documents
from boutbook.scale.ordering import HOT_GROUP_SETTING
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import app_model


def read_published_values(output_dir, field):
    lines = (
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_bytes().splitlines()
    )
    return [json.loads(line)[field] for line in lines]


def test_document_json_matches_app_format(spark):
    model = app_model(
        spark,
        person=[("p", "Zoë", 'O"Neil')],
        role=[("r", "p")],
        participant=[("b", "r"), ("a", None)],
        match=[("m", "QF"), ("unplayed", None)],
        participant_match=[
            ("m", "b", True, 7, "DEC", None, "unplayed"),
            ("m", "a", None, 2),
            ("m", "unknown", False, 0),
        ],
    )
    assert [
        text
        for (text,) in collect_sorted_tuples(
            documents(model).select(as_json("document"))
        )
    ] == [
        '{"id":"m","name":"QF","nextMatchId":"unplayed","startTime":null,"state":"DONE",'
        '"participants":['
        '{"id":"a","name":null,"isWinner":null,"resultText":"LOST 2","status":"PLAYED"},'
        '{"id":"b","name":"Zoë O\\"Neil","isWinner":true,"resultText":"WON 7 (DEC)",'
        '"status":"PLAYED"}]}',
        '{"id":"unplayed","name":null,"nextMatchId":null,"startTime":null,"state":"DONE",'
        '"participants":null}',
    ]


@pytest.fixture
def listing(spark, configure):
    """Return a model whose matches are named by bracket order and skewed to one tournament.

    Partition coalescing is disabled so that multiple tasks write the output.
    """
    configure(
        {
            HOT_GROUP_SETTING: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    positions = random.Random(0).sample(range(200), 200)
    tournament_ids = {0: None, 1: "small"}
    matches = [
        (f"m{n}", str(p), 1, p, tournament_ids.get(p % 50, "large"))
        for n, p in enumerate(positions)
    ]
    return app_model(spark, match=[*matches, ("a", "last", 1, None, "large")])
