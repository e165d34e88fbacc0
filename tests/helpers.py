"""Builders of small parcels-shaped tables for tests."""

from __future__ import annotations

from pyspark.sql import types as T

from landshift.vocab import IMAGE_FIELDS, image_column

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def parcels_schema() -> T.StructType:
    fields = [T.StructField("area_id", T.LongType()), T.StructField("dataset", T.StringType()),
              T.StructField("geom_type", T.StringType()),
              T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(POINT))))]
    fields += [T.StructField(f"date{i}", T.StringType()) for i in range(5)]
    fields += [T.StructField(f"change_status_date{i}", T.StringType()) for i in range(5)]
    fields += [T.StructField(image_column(f, s), T.DoubleType()) for s in range(5) for f in IMAGE_FIELDS]
    fields += [T.StructField(n, T.StringType()) for n in ("urban_type", "geography_type", "change_type")]
    return T.StructType(fields)


def area(area_id, dates=(None,) * 5, statuses=(None,) * 5, images=None, urban=None, geo=None,
         change_type=None, dataset="train", geometry=None):
    """One parcels row; ``images`` maps slot to a dict of image fields."""
    row = {"area_id": area_id, "dataset": dataset, "geom_type": "Polygon" if geometry else None,
           "geometry": geometry, "urban_type": urban, "geography_type": geo, "change_type": change_type}
    for i in range(5):
        row[f"date{i}"] = dates[i]
        row[f"change_status_date{i}"] = statuses[i]
        for f in IMAGE_FIELDS:
            row[image_column(f, i)] = (images or {}).get(i, {}).get(f)
    return row


def table(spark, rows):
    schema = parcels_schema()
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def ring(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]
