"""Delivered catalog files: what is rejected, what is counted, and what comes into use. All files are
made up for the tests."""

import copy
import json
import os

import pytest

from treadwatt import schemas
from treadwatt.operators.catalog_files import judge_files

TILE = {"tileId": "ABCDEF00-1111-4222-8333-444455556666", "manufacturer": "Ålpha", "size": "M", "color": "grey",
        "installationDate": "2024-02-29", "lastInspectionDate": "2024-03-01", "isActive": True}
SITE = {"code": "S1", "name": "Old Bridge", "placeType": "BRIDGE", "tileInstances": [TILE, {**TILE, "tileId": TILE["tileId"].lower(), "extra": [1]}]}
GOOD = {"manufacturers": ["Ålpha"], "cities": [{"code": "C1", "name": "Town", "chokepoints": [SITE, {**SITE, "code": "S2", "tileInstances": []}]},
                                               {"code": "C1", "name": "Town again", "chokepoints": [SITE]}]}
DEVICES = [{"id": "lamp", "name": "Lamp", "dailyRequiredWh": 1.5}, {"id": "clock", "name": "Clock", "dailyRequiredWh": 0}]


def changed(path, value):
    """``GOOD`` with another value at ``path``, or without the field if ``value`` is ``...``."""
    doc = copy.deepcopy(GOOD)
    at = doc
    for step in path[:-1]:
        at = at[step]
    if value is ...:
        del at[path[-1]]
    else:
        at[path[-1]] = value
    return json.dumps(doc)


TILE_AT = ("cities", 0, "chokepoints", 0, "tileInstances", 0)
BAD = ["", "{", json.dumps(GOOD)[:-1], json.dumps([GOOD]), json.dumps(GOOD) + " x", json.dumps(GOOD) * 2, f"{json.dumps(GOOD)}, {json.dumps(GOOD)}", "null", "{}",
       changed(("manufacturers",), ["Alpha"]), changed(("manufacturers",), None), changed(("cities",), ...), changed(("cities", 1), None),
       changed(("cities", 0, "name"), None), changed(("cities", 0, "chokepoints", 1, "code"), ...), changed(("cities", 0, "chokepoints", 1, "placeType"), "bridge"),
       changed(("cities", 0, "chokepoints", 1, "tileInstances"), ...), changed((*TILE_AT, "tileId"), "x"), changed((*TILE_AT, "size"), None),
       changed((*TILE_AT, "installationDate"), "2023-02-29"), changed((*TILE_AT, "lastInspectionDate"), ...), changed((*TILE_AT, "isActive"), "maybe")]
FINE = [json.dumps(GOOD), json.dumps(GOOD, indent=2) + "\n", changed((*TILE_AT, "isActive"), ...), changed((*TILE_AT, "isActive"), None), changed(("note",), {"a": 1})]
BAD_DEVICES = ["{}", "[", json.dumps(DEVICES[0]), json.dumps([*DEVICES, None]), json.dumps([{**DEVICES[0], "id": " "}]), json.dumps([{**DEVICES[0], "name": None}]),
               json.dumps([{**DEVICES[0], "dailyRequiredWh": -1}]), '[{"id": "a", "name": "b", "dailyRequiredWh": NaN}]', '[{"id": "a", "name": "b"}]']


@pytest.fixture()
def place_types(spark):
    return spark.createDataFrame([(1, "BRIDGE", "Bridge", "LOW")], schemas.PLACE_TYPES)


def files(spark, *rows):
    return spark.createDataFrame([(seq, kind, body) for seq, (kind, body) in enumerate(rows, 1)], schemas.CATALOG_FILES)


def test_a_file_is_good_or_rejected_whole(spark, place_types):
    rows = [*[("registry", b, False) for b in BAD], *[("registry", b, True) for b in FINE], *[("devices", b, False) for b in BAD_DEVICES],
            ("devices", json.dumps(DEVICES), True), ("devices", "[]", True), ("tiles", json.dumps(GOOD), False), ("registry", json.dumps(DEVICES), False)]
    got = {r["file_seq"]: r["status"] for r in judge_files(files(spark, *[row[:2] for row in rows]), place_types).collect()}
    assert [(rows[seq - 1][1], status) for seq, status in sorted(got.items())] == [(body, "loaded" if good else "rejected") for _, body, good in rows]
