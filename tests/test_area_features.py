"""Image indices, tags, labels and cleaning on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landshift.functions.text import split_tags
from landshift.operators import labels as lab
from landshift.operators import spectral, tags
from landshift.operators.evaluation import predict_argmax
from landshift.operators.slots import with_slot_arrays
from tests.helpers import area, table


def test_image_indices(spark):
    imgs = {0: {"red_mean": 100.0, "green_mean": 150.0, "blue_mean": 50.0,
                "red_std": 10.0, "green_std": 20.0, "blue_std": 30.0},
            1: {"red_mean": 100.0, "green_mean": None, "blue_mean": 50.0,
                "red_std": 10.0, "green_std": None, "blue_std": 20.0}}
    rows = [area(1, ("01-01-2020", "01-02-2020", None, None, None), ("Greenland",) * 5, imgs),
            area(2, ("01-01-2020", None, None, None, None), ("Greenland",) * 5)]
    df = with_slot_arrays(table(spark, rows))
    out = {r["area_id"]: r.asDict() for r in df.select("area_id", *spectral.image_block(F.col("tl"))).collect()}
    a = out[1]
    assert a["brightness_t1"] == pytest.approx(123.65)
    assert (a["texture_t1"], a["exg_t1"], a["exr_t1"]) == (pytest.approx(20.0), 150.0, pytest.approx(-10.0))
    assert a["saturation_t1"] == pytest.approx(0.666667, abs=1e-6)
    assert (a["brightness_t2"], a["texture_t2"], a["exg_t2"]) == (pytest.approx(35.6), 10.0, -150.0)
    assert a["exr_t2"] == pytest.approx(140.0) and a["saturation_t2"] == pytest.approx(1.0, abs=1e-6)
    assert a["delta_brightness"] == pytest.approx(-88.05) and a["delta_exg"] == pytest.approx(-300.0)
    assert all(out[2][k] == 0 for k in out[2] if k.startswith(("brightness_t", "delta_")))


def test_saturation_of_a_zero_divisor_is_infinite_or_nan(spark):
    images = {0: {"red_mean": -1e-6, "green_mean": -2.0, "blue_mean": -3.0}, 1: {f"{b}_mean": -1e-6 for b in ("red", "green", "blue")}}
    rows = [area(1, ("01-01-2020", "01-02-2020", None, None, None), images=images)]
    got = with_slot_arrays(table(spark, rows)).select(*spectral.index_timeline(F.col("tl"), "saturation")).first()
    assert got[0] == float("inf") and got[1] != got[1] and got[2] == 0


URBAN = [(1, None, [], 0, 1, 0, 0), (2, "N,A", ["N,A"], 0, 1, 0, 0), (3, "N/A", ["N/A"], 1, 1, 0, 0),
         (4, "Rural", ["Rural"], 1, 0, 1, 1), (5, "N,A,Rural", ["N", "A", "Rural"], 3, 1, 1, 1),
         (6, "Rural, Industrial,,Rural", ["Rural", "Industrial", "Rural"], 3, 4, 1, 1),
         (7, "Semi-Rural", ["Semi-Rural"], 1, 1, 0, 1), (8, "", [], 0, 1, 0, 0)]


def test_tags(spark):
    rows = [area(k, urban=u, geo="Riverside Farms") for k, u, *_ in URBAN]
    df = table(spark, rows).select("area_id", split_tags(F.col("urban_type")).alias("t"),
                                   *tags.neighbourhood_block(F.col("urban_type"), F.col("geography_type")))
    got = {r["area_id"]: r for r in df.collect()}
    for k, _, toks, n, density, onehot, rural in URBAN:
        r = got[k]
        assert (list(r["t"]), r["n_urban_tags"], r["urban_density_score"], r["urban_Rural"], r["is_rural"]) == \
            (toks, n, density, onehot, rural), k
        assert (r["has_water"], r["has_farms"], r["geo_River"], r["geo_Farms"]) == (1, 1, 0, 0)


def test_label_encode_is_exact(spark):
    df = spark.createDataFrame([("Residential",), ("residential",), (" Road ",), ("Mega Project",), (None,),
                                ("Mega Projects",)], "c string")
    assert [r[0] for r in df.select(lab.label_encode(F.col("c"))).collect()] == [2, None, None, None, None, 5]


def test_sanitize(spark):
    vals = [None, float("nan"), float("inf"), float("-inf"), 2e12, -2e12, -1.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert [r[0] for r in df.select(lab.sanitize(F.col("x"))).collect()] == [0.0, 0.0, 0.0, 0.0, 1e12, -1e12, -1.0]


def test_argmax_ties_and_nulls(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([None, 0.1, 0.3],), (None,), ([None, None],)], "s array<double>")
    assert [r[0] for r in df.select(predict_argmax(F.col("s"))).collect()] == [0, 2, None, None]
