"""The nearest of some points on the globe for very many places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.functions.scalars import EARTH_RADIUS_KM

#: Places that a task compares with all points at a time.
PLACES_AT_ONCE = 256
#: More than the rounding error of a product of two directions.
SLACK = 1e-12


def nearest_point(places: DataFrame, points: DataFrame) -> DataFrame:
    """Adds region and km of the nearest point to places with lat and lon; ties go to the smallest region.

    ``points`` is (region, lat, lon), a short table that every task gets, so places
    are not shuffled. The products of directions from the globe's centre find the points
    that are nearest but for rounding, mostly one; their distances then decide. Without points, or without
    coordinates, a place has no row.
    """
    rows = points.select("region", "lat", "lon").toPandas().sort_values("region")
    shared = places.sparkSession.sparkContext.broadcast((rows["region"].tolist(), *np.radians(rows[["lat", "lon"]].to_numpy(float).T)))

    def directions(lat: np.ndarray, lon: np.ndarray) -> list[np.ndarray]:
        return [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions, lats, lons = shared.value
        ends = directions(lats, lons)
        for batch in (b.slice(at, PLACES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PLACES_AT_ONCE) if regions):
            lat, lon = (np.radians(batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False)) for c in ("lat", "lon"))
            product = sum(np.multiply.outer(own, end) for own, end in zip(directions(lat, lon), ends))
            place, point = np.nonzero(product >= product.max(axis=1, keepdims=True) - SLACK)
            half = (np.sin((lats[point] - lat[place]) / 2) ** 2
                    + np.cos(lat[place]) * np.cos(lats[point]) * np.sin((lons[point] - lon[place]) / 2) ** 2)
            km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(half)))
            order = np.lexsort((point, km, place))
            place, first = np.unique(place[order], return_index=True)
            best = order[first]
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(place)).columns, pa.array([regions[i] for i in point[best]], pa.string()),
                                              pa.array(km[best])], [*batch.schema.names, "region", "km"])

    placed = places.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return placed.mapInArrow(near, T.StructType([*placed.schema.fields, T.StructField("region", T.StringType()), T.StructField("km", T.DoubleType())]))
