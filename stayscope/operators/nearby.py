"""Sums over all places within some metres of each place, without making pairs of places.

Places are dealt out to cubes laid over the globe, four times as wide as the distance,
together with those just outside.  In a cube they are sorted by narrow strips and by their
position along each: what surely lies within the distance is then one stretch of every strip,
whose sum is the difference of two running totals.  Only places near the
circle's edge are measured.  So a crowded neighbourhood costs little more per place than an
empty one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
STRIPS, AT_ONCE = 32, 10_000


def _metres(lat1, lon1, lat2, lon2):
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(h), 1.0))


def _sums_in_cube(places: pd.DataFrame, values: list[str], within_m: float) -> pd.DataFrame:
    """For each place marked ``own``, the sums of whole-number ``values`` over all places within reach."""
    lat, lon = np.radians(places["lat"].to_numpy()), np.radians(places["lon"].to_numpy())
    spot = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    up = spot.mean(axis=0) / np.linalg.norm(spot.mean(axis=0))
    east = np.cross(up, np.eye(3)[np.abs(up).argmin()])
    east /= np.linalg.norm(east)
    u, v = EARTH_RADIUS_M * spot @ east, EARTH_RADIUS_M * spot @ np.cross(up, east)
    # Seen from above, distances are never longer than on the globe, and shorter by the slope at most.
    outer, inner = within_m * (1 + 1e-6), within_m * (spot @ up).min() * (1 - 1e-6)

    height, u, v = within_m / STRIPS, u - u.min(), v - v.min()
    strip, width = np.floor(v / height), u.max() + 4 * within_m
    order = np.argsort(strip * width + u, kind="stable")
    lat, lon, u, v, strip = lat[order], lon[order], u[order], v[order], strip[order]
    key, table = strip * width + u, places[values].to_numpy(np.int64)[order]
    running = np.vstack([np.zeros((1, len(values)), np.int64), table.cumsum(axis=0)])
    asked = np.flatnonzero(places["own"].to_numpy()[order])
    sums = np.zeros((len(asked), len(values)), np.int64)
    for begin in range(0, len(asked), AT_ONCE):
        mine, out = asked[begin:begin + AT_ONCE], sums[begin:begin + AT_ONCE]
        for step in range(-STRIPS - 1, STRIPS + 2):
            there = strip[mine] + step
            low, high = there * height - v[mine], (there + 1) * height - v[mine]
            nearest, farthest = np.maximum(0, np.maximum(low, -high)), np.maximum(np.abs(low), np.abs(high))
            reach, sure = np.sqrt(np.maximum(outer ** 2 - nearest ** 2, 0)), inner ** 2 - farthest ** 2
            middle = there * width + u[mine]
            a, d = np.searchsorted(key, middle - reach), np.searchsorted(key, middle + reach, "right")
            half = np.sqrt(np.maximum(sure, 0))
            b = np.where(sure > 0, np.searchsorted(key, middle - half), d)
            c = np.where(sure > 0, np.searchsorted(key, middle + half, "right"), d)
            out += running[c] - running[b]
            for start, end in ((a, b), (c, d)):
                many = end - start
                ends = many.cumsum()
                other = np.arange(many.sum()) + np.repeat(start - ends + many, many)
                me = np.repeat(mine, many)
                near = _metres(lat[me], lon[me], lat[other], lon[other]) <= within_m
                edge = np.vstack([np.zeros((1, len(values)), np.int64), (table[other] * near[:, None]).cumsum(axis=0)])
                out += edge[ends] - edge[ends - many]
    return places[["lat", "lon"]].iloc[order[asked]].assign(**dict(zip(values, sums.T)))


def sums_nearby(places: DataFrame, values: list[str], within_m: float) -> DataFrame:
    """``lat, lon`` and the sums of the whole-number ``values`` over all ``places`` within ``within_m`` metres, its own included.

    ``places`` has each ``lat, lon`` (degrees) once.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    side, margin = 4 * within_m, within_m * 1.001
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = {name: F.floor(EARTH_RADIUS_M * axis / side) for name, axis in axes.items()}
    seen = places.where(~F.isnan("lat") & ~F.isnan("lon")).withColumns({f"own_{name}": c for name, c in cube.items()})
    for name, axis in axes.items():
        seen = seen.withColumn(name, F.explode(F.array_distinct(F.array(
            *[F.floor((EARTH_RADIUS_M * axis + shift) / side) for shift in (-margin, 0, margin)]))))
    own = reduce(lambda a, b: a & b, [F.col(name) == F.col(f"own_{name}") for name in axes])
    fields = ", ".join(f"{name} long" for name in values)
    return (seen.select(*axes, "lat", "lon", *values, own.alias("own")).groupBy(*axes)
            .applyInPandas(lambda rows: _sums_in_cube(rows, values, within_m), f"lat double, lon double, {fields}"))
