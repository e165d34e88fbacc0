"""Fixed vocabularies of the parcel-change domain.

These values decide column names and feature values, so they are stated
once here and passed to operators as defaults.
"""

from __future__ import annotations

# Construction statuses, in feature-column order.
STATUSES = [
    "Greenland",
    "Land Cleared",
    "Prior Construction",
    "Excavation",
    "Materials Dumped",
    "Materials Introduced",
    "Construction Started",
    "Construction Midway",
    "Construction Done",
    "Operational",
]

# Construction phase of each status; statuses not listed have no phase.
PHASES = {
    "pre": ["Greenland", "Prior Construction"],
    "site_prep": ["Land Cleared", "Excavation"],
    "materials": ["Materials Dumped", "Materials Introduced"],
    "construction": ["Construction Started", "Construction Midway", "Construction Done"],
    "post": ["Operational"],
}

# Construction-progress rank of a raw status; any other value ranks 0.
STATUS_RANK = {
    "Greenland": 0,
    "Land Cleared": 10,
    "Demolition": 10,
    "Materials Introduced": 20,
    "Materials Dumped": 20,
    "Prior Construction": 30,
    "Excavation": 30,
    "Construction Started": 40,
    "Construction Midway": 60,
    "Construction Done": 90,
    "Operational": 100,
}

# Change classes and their label numbers.
CLASSES = ["Demolition", "Road", "Residential", "Commercial", "Industrial", "Mega Projects"]

# Known neighbourhood tags that get a one-hot column.
URBAN_TAGS = ["Dense Urban", "Sparse Urban", "Industrial", "Rural", "Urban Slum"]
GEO_TAGS = [
    "Sparse Forest",
    "Grass Land",
    "Dense Forest",
    "Farms",
    "Barren Land",
    "Lakes",
    "River",
    "Coastal",
    "Desert",
    "Hills",
    "Snow",
]

# Ordinal density of an urban tag; unlisted tags count 1.
URBAN_DENSITY = {
    "Rural": 0,
    "N,A": 1,
    "Urban Slum": 2,
    "Sparse Urban": 3,
    "Dense Urban": 4,
    "Industrial": 4,
}

# The whole tag string that stands for "no tag".
NO_TAG_MARKER = "N,A"

# Substring keywords of the neighbourhood flags.
WATER_KEYWORDS = ["River", "Lakes", "Coastal"]

# Number of dated observation slots per area, and the raw image statistics.
N_SLOTS = 5
BANDS = ["red", "green", "blue"]
BAND_STATS = ["mean", "std"]
IMAGE_FIELDS = [f"{b}_{s}" for s in BAND_STATS for b in BANDS]


def safe_name(value: str) -> str:
    """Column-name form of a vocabulary value: spaces become underscores."""
    return value.replace(" ", "_")


def image_column(field: str, slot: int) -> str:
    """Raw parcels column of an image statistic; image columns number slots from 1."""
    return f"img_{field}_date{slot + 1}"


def raw_image_columns(n_slots: int = N_SLOTS) -> list[str]:
    """The raw image columns in model order: by slot, then red, green, blue means and deviations."""
    order = [f"{b}_mean" for b in BANDS] + [f"{b}_std" for b in BANDS]
    return [image_column(f, s) for s in range(n_slots) for f in order]
