"""FeatureCollection files, cut into blocks at any byte."""

from __future__ import annotations

import json

import pytest

from landshift.session import fresh_path
from landshift.sources.feature_collection import collection_areas, read_feature_collections

# Made-up features whose texts hold braces, brackets, quotes and escapes.
FEATURES = [
    {"type": "Feature", "id": 1, "geometry": None, "properties": {"urban_type": 'a}{"[,\\'}},
    {"properties": {"index": 7, "date0": "}],", "extra": {"deep": [{"a": 1}, {}]}}, "type": "Feature", "id": 2, "geometry": {
        "coordinates": [[[1, 2], [3.5, 4], [1, 2]]], "type": "Polygon"}},
    {"type": "Feature", "id": 3, "geometry": {"type": "MultiPolygon", "coordinates": []}, "properties": {"img_red_mean_date1": float("nan")}},
    {"type": "Feature", "id": 4, "geometry": {"type": "Polygon", "coordinates": [[]]}, "properties": {"change_type": "é \\\\"}}]
CRS = {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84 }"}}


def layouts():
    plain = {"type": "FeatureCollection", "features": FEATURES}
    named = {"crs": CRS, "features": FEATURES, "name": "x}", "type": "FeatureCollection"}
    return [json.dumps(plain), json.dumps(named, indent=2) + "\n\n", json.dumps(plain, separators=(",", ":"), ensure_ascii=False) + "\n"]


@pytest.fixture
def read(spark, tmp_path):
    def run(text, block_bytes):
        (tmp_path / "areas.geojson").write_text(text)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
        try:
            return read_feature_collections(spark, str(tmp_path / "areas.geojson"), fresh_path(spark, "items"))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    return run


@pytest.mark.parametrize("layout", range(3))
@pytest.mark.parametrize("block_bytes", [37, 101, 100_000])
def test_every_feature_comes_once(read, layout, block_bytes):
    got = read(layouts()[layout], block_bytes).orderBy("position").collect()
    assert [r.position for r in got] == [0, 1, 2, 3]
    assert [json.dumps(json.loads(r.body)) for r in got] == [json.dumps(f) for f in FEATURES]


def test_typed_rows(read):
    one, two, three, four = collection_areas(read(layouts()[1], 64)).orderBy("position").collect()
    assert (one.area_id, one.geom_type, one.geometry, one.urban_type, one.date0) == (1, None, None, 'a}{"[,\\', None)
    assert (two["index"], two.date0, two.geom_type, [tuple(v) for v in two.geometry[0][0]]) == (7, "}],", "Polygon", [(1, 2), (3.5, 4), (1, 2)])
    assert (three.geom_type, three.geometry) == ("MultiPolygon", []) and three.img_red_mean_date1 != three.img_red_mean_date1
    assert (four.geometry, four.change_type) == ([[[]]], "é \\\\")


@pytest.mark.parametrize("damage", [lambda t: t[:-1], lambda t: t[:len(t) // 2], lambda t: t[:-2] + "}", lambda t: t + "}", lambda t: t.replace("FeatureC", "C"),
                                    lambda t: t.replace(', {"type": "Feature", "id": 3', ' {"type": "Feature", "id": 3'), lambda t: t[:-2] + ",]}"])
def test_damaged_files_stop_the_job(read, damage):
    with pytest.raises(ValueError, match="areas.geojson is"):
        read(damage(layouts()[0]), 100).collect()


def test_empty_collection(read):
    assert read('{"type": "FeatureCollection", "features": []}', 100).count() == 0
