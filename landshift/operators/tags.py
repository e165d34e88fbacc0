"""Neighbourhood tag features from the urban and geography tag strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landshift.functions.text import literal_map, split_tags, strip_ws
from landshift.vocab import GEO_TAGS, NO_TAG_MARKER, URBAN_DENSITY, URBAN_TAGS, WATER_KEYWORDS, safe_name

UNLISTED_DENSITY = 1


def tag_multi_hot(tags: Column, known: list[str], prefix: str) -> list[Column]:
    """One 0/1 column per known tag, by exact token match."""
    return [F.array_contains(tags, t).cast("int").alias(f"{prefix}_{safe_name(t)}") for t in known]


def urban_density(urban_tags: Column, density: dict = URBAN_DENSITY) -> Column:
    """Highest density among the tags; unlisted tags and no tags count 1."""
    lookup = literal_map(density)
    levels = F.transform(urban_tags, lambda t: F.coalesce(F.try_element_at(lookup, t), F.lit(UNLISTED_DENSITY)))
    return F.coalesce(F.array_max(levels), F.lit(UNLISTED_DENSITY)).cast("int")


def tag_count(raw: Column, tags: Column) -> Column:
    """Number of tags, repeats included; 0 for null and for the no-tag marker."""
    return (F.when(raw.isNull() | (strip_ws(raw) == NO_TAG_MARKER), F.lit(0))
            .otherwise(F.size(tags))).cast("int")


def contains_any(raw: Column, keywords: list[str]) -> Column:
    """1 when the raw string contains any keyword (case-sensitive), 0 otherwise or for null."""
    hit = F.lit(False)
    for k in keywords:
        hit = hit | raw.contains(k)
    return F.coalesce(hit, F.lit(False)).cast("int")


def neighbourhood_scores(urban: Column, geo: Column) -> list[Column]:
    """Density, tag counts and keyword flags."""
    urban_tags, geo_tags = split_tags(urban), split_tags(geo)
    return [
        urban_density(urban_tags).alias("urban_density_score"),
        tag_count(urban, urban_tags).alias("n_urban_tags"),
        tag_count(geo, geo_tags).alias("n_geo_tags"),
        contains_any(geo, WATER_KEYWORDS).alias("has_water"),
        contains_any(geo, ["Dense Forest"]).alias("has_dense_forest"),
        contains_any(geo, ["Farms"]).alias("has_farms"),
        contains_any(urban, ["Rural"]).alias("is_rural"),
    ]


def tag_flags(urban: Column, geo: Column) -> list[Column]:
    """One 0/1 column per known urban and geography tag."""
    return [*tag_multi_hot(split_tags(urban), URBAN_TAGS, "urban"), *tag_multi_hot(split_tags(geo), GEO_TAGS, "geo")]


def neighbourhood_block(urban: Column, geo: Column) -> list[Column]:
    """Density, tag counts, keyword flags and the tag one-hots, in feature order."""
    return [*neighbourhood_scores(urban, geo), *tag_flags(urban, geo)]
