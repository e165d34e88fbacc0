"""Image indices of an area's timeline, by chronological position.

Missing (null or NaN) band values count as 0 before any formula;
infinite values are kept and follow IEEE arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landshift.vocab import BANDS, IMAGE_FIELDS

# Index names in feature order, and the weights of the brightness index.
INDEX_NAMES = ["brightness", "texture", "exg", "saturation", "exr"]
BRIGHTNESS_WEIGHTS = (0.299, 0.587, 0.114)
SATURATION_EPS = 1e-6
EXR_RED_WEIGHT = 1.4


def _value(obs: Column, field: str) -> Column:
    return F.coalesce(obs[field], F.lit(0.0))


def indices(obs: Column) -> dict[str, Column]:
    """The five indices of one observation struct (null struct gives nulls)."""
    r, g, b = (_value(obs, f"{band}_mean") for band in BANDS)
    rs, gs, bs = (_value(obs, f"{band}_std") for band in BANDS)
    wr, wg, wb = BRIGHTNESS_WEIGHTS
    top, low = F.greatest(r, g, b), F.least(r, g, b)
    spread, divisor = top - low, top + F.lit(SATURATION_EPS)
    return {
        "brightness": F.lit(wr) * r + F.lit(wg) * g + F.lit(wb) * b,
        "texture": (rs + gs + bs) / F.lit(3.0),
        "exg": F.lit(2.0) * g - r - b,
        # A divisor of 0 gives what IEEE division does: infinity, or NaN for 0 / 0.
        "saturation": F.coalesce(F.try_divide(spread, divisor), spread * F.lit(float("inf"))),
        "exr": F.lit(EXR_RED_WEIGHT) * r - g,
    }


def band_timeline(tl: Column, n_slots: int = 5) -> list[Column]:
    """``img_<band>_<stat>_t<t>``: the six statistics at positions 1..5, 0 where absent."""
    out = []
    for t in range(1, n_slots + 1):
        obs = F.get(tl, t - 1)
        for f in IMAGE_FIELDS:
            out.append(F.when(obs.isNotNull(), _value(obs, f)).otherwise(F.lit(0.0)).alias(f"img_{f}_t{t}"))
    return out


def index_timeline(tl: Column, name: str, n_slots: int = 5) -> list[Column]:
    """``<index>_t<t>`` at positions 1..5, 0 where absent."""
    out = []
    for t in range(1, n_slots + 1):
        obs = F.get(tl, t - 1)
        out.append(F.when(obs.isNotNull(), indices(obs)[name]).otherwise(F.lit(0.0)).alias(f"{name}_t{t}"))
    return out


def index_deltas(tl: Column) -> list[Column]:
    """Index at the last position minus at the first; 0 with fewer than two observations."""
    n = F.size(tl)
    first, last = indices(F.get(tl, 0)), indices(F.get(tl, n - 1))
    return [F.when(n >= 2, last[name] - first[name]).otherwise(F.lit(0.0)).alias(f"delta_{name}")
            for name in INDEX_NAMES]


def image_block(tl: Column, n_slots: int = 5) -> list[Column]:
    """Band statistics and the five indices at each position, then the deltas."""
    out = []
    for t in range(1, n_slots + 1):
        obs = F.get(tl, t - 1)
        present = obs.isNotNull()
        for f in IMAGE_FIELDS:
            out.append(F.when(present, _value(obs, f)).otherwise(F.lit(0.0)).alias(f"img_{f}_t{t}"))
        idx = indices(obs)
        for name in INDEX_NAMES:
            out.append(F.when(present, idx[name]).otherwise(F.lit(0.0)).alias(f"{name}_t{t}"))
    return out + index_deltas(tl)
