"""Connected bodies of fast and slow cells in three-dimensional grids.

The grid is cut into cubes of 32 cells a side and each cube is labelled in one
task. What remains are links between parts on both sides of a cut. They are
resolved in levels: eight cubes a side make a larger one, eight of these a
still larger one, and each link is settled at the first level that holds both
its ends. So the number of passes depends on the size of the grid, not on how
long or winding a body is, and a task sees the cuts within its cube, never the
cells between them.

A part or body is named by the number of its first cell (radius, then latitude,
then longitude ascending), which makes the names independent of the cutting.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.operators.grid import axis_index_tables
from mantlegrid.sources import snapshots

SIDE = 32
GROWTH = 8

AXES = ("r_idx", "lat_idx", "lon_idx")
FIELD = ["model_id", "variable", "sign"]


def united(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` members the first one it is linked to; a and b are the ends of the links.

    Every group ties itself to a smaller neighbour until none is left, which
    at least halves the groups that still have one.
    """
    first = np.arange(size)
    while True:
        low = np.minimum(first[a], first[b])
        if (first[a] == low).all() and (first[b] == low).all():
            return first
        np.minimum.at(first, first[a], low)
        np.minimum.at(first, first[b], low)
        while (first[first] != first).any():
            first = first[first]


def _parts(cube: pa.Table) -> pa.Table:
    """The part that each cell of one cube belongs to."""
    cell = cube["cell"].to_numpy()
    order = np.argsort(cell)
    place = tuple(cube[axis].to_numpy()[order] % SIDE for axis in AXES)
    number = np.full((SIDE + 1,) * 3, -1)
    number[place] = np.arange(len(cell))
    links = []
    for axis in range(3):
        beside = number[tuple(p + (i == axis) for i, p in enumerate(place))]
        links.append(np.stack([np.flatnonzero(beside >= 0), beside[beside >= 0]]))
    first = united(len(cell), *np.concatenate(links, axis=1))
    part = np.empty_like(cell)
    part[order] = cell[order][first]
    return cube.append_column("part", pa.array(part))


def _merged(links: pa.Table) -> pa.Table:
    """The body that each linked part belongs to, as far as these links tell; parts that keep their name are left out."""
    names, ends = np.unique(np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    first = united(len(names), *ends.reshape(2, -1))
    moved = first != np.arange(len(names))
    keys = {k: pa.repeat(links[k][0], int(moved.sum())) for k in FIELD}
    return pa.table(keys | {"part": pa.array(names[moved]), "body": pa.array(names[first][moved])})


def _renamed(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``column`` replaced by the body that ``names`` gives for it, if any."""
    known = names.select(*FIELD, F.col("part").alias(column), F.col("body").alias("_body"))
    joined = rows.join(known, [*FIELD, column], "left")
    return joined.withColumn(column, F.coalesce("_body", column)).drop("_body").select(rows.columns)


def label_bodies(marked: DataFrame, grid: DataFrame, folder: str) -> DataFrame:
    """Add to every marked cell the first cell of its body.

    ``marked``: (model_id, depth_km, lat, lon, variable, sign, ...), the cells
    that may belong to a body; cells touch within equal model, variable and
    sign. ``grid``: all cells of the models, whose distinct values are the axes.
    Cells touch if one index differs by 1; the first and the last longitude
    touch too. Adds r_idx, lat_idx, lon_idx and first_r_idx, first_lat_idx,
    first_lon_idx. Intermediate tables go to ``folder``.
    """
    spark = marked.sparkSession
    depth, lat, lon = axis_index_tables(grid)
    sizes = [t.groupBy("model_id").agg((F.max(i) + 1).cast("long").alias(n)) for t, i, n in ((lat, "lat_idx", "n_lat"), (lon, "lon_idx", "n_lon"), (depth, "r_idx", "n_r"))]
    sizes = snapshots.stage(spark, reduce(lambda x, y: x.join(y, "model_id"), sizes), f"{folder}/sizes")
    placed = marked.join(depth, ["model_id", "depth_km"]).join(lat, ["model_id", "lat"]).join(lon, ["model_id", "lon"]).join(sizes, "model_id")
    cell = (F.col("r_idx") * F.col("n_lat") + F.col("lat_idx")) * F.col("n_lon") + F.col("lon_idx")
    placed = placed.withColumn("cell", cell)

    cube = [F.floor(F.col(axis) / SIDE).alias(f"in_{axis}") for axis in AXES]
    slim = placed.select(*FIELD, *AXES, "n_lat", "n_lon", "cell", *[c for c in marked.columns if c not in FIELD])
    schema = slim.withColumn("part", F.lit(0).cast("long")).schema
    parts = snapshots.stage(spark, slim.groupBy(*FIELD, *cube).applyInArrow(_parts, schema), f"{folder}/parts")

    longest = sizes.agg(F.max(F.greatest("n_r", "n_lat", "n_lon"))).first()[0]
    links = _links(parts)
    names = None
    for level in range(1, _levels(longest or 0) + 1):
        if level == 1:
            links = snapshots.stage(spark, links, f"{folder}/links")
        here = links.where(F.col("level") == level)
        if names is not None:
            here = _renamed(_renamed(here, "a", names), "b", names).where("a != b")
        merged = here.groupBy(*FIELD, "cube").applyInArrow(_merged, "model_id long, variable string, sign string, part long, body long")
        merged = snapshots.stage(spark, merged, f"{folder}/merged")
        names = merged if names is None else snapshots.stage(spark, _renamed(names, "body", merged).unionByName(merged), f"{folder}/names")

    body = _renamed(parts, "part", names)
    row = F.floor(F.col("part") / F.col("n_lon"))
    firsts = (F.floor(row / F.col("n_lat")), F.pmod(row, "n_lat"), F.pmod("part", "n_lon"))
    return body.select(*marked.columns, *AXES, *[value.cast("int").alias(f"first_{axis}") for value, axis in zip(firsts, AXES, strict=True)])


def _levels(longest: int) -> int:
    """Levels until one cube holds an axis of that length."""
    return max(1, math.ceil(math.log(max(longest, 2) / SIDE, GROWTH)))


def _links(parts: DataFrame) -> DataFrame:
    """Pairs of parts that touch across a cut, with the level and the cube that hold both."""
    r, lat, lon = (F.col(axis) for axis in AXES)
    before = F.when(lon == 0, F.col("n_lon") - 1).otherwise(lon - 1)
    beside = F.array(
        F.when((r > 0) & (r % SIDE == 0), F.struct((r - 1).alias("r"), lat.alias("lat"), lon.cast("long").alias("lon"))),
        F.when((lat > 0) & (lat % SIDE == 0), F.struct(r.alias("r"), (lat - 1).alias("lat"), lon.cast("long").alias("lon"))),
        F.when(lon % SIDE == 0, F.struct(r.alias("r"), lat.alias("lat"), before.alias("lon"))),
    )
    near = parts.select(*FIELD, *AXES, "n_lat", "n_lon", F.col("part").alias("a"), F.explode(F.array_compact(beside)).alias("at"))
    near = near.withColumn("cell", (F.col("at.r") * F.col("n_lat") + F.col("at.lat")) * F.col("n_lon") + F.col("at.lon"))
    edge = (r % SIDE == SIDE - 1) | (lat % SIDE == SIDE - 1) | (lon % SIDE == SIDE - 1) | (lon == F.col("n_lon") - 1)
    found = near.join(parts.where(edge).select(*FIELD, "cell", F.col("part").alias("b")), [*FIELD, "cell"]).where("a != b")

    def cube(level: int) -> F.Column:
        return F.array(*[F.floor(F.col(axis) / (SIDE * GROWTH**level)) for axis in AXES])

    def holds(level: int) -> F.Column:
        other = F.array(*[F.floor(F.col(f"at.{name}") / (SIDE * GROWTH**level)) for name in ("r", "lat", "lon")])
        return cube(level) == other

    top = 12  # cubes of 32 * 8^12 cells a side hold every axis
    level = F.coalesce(*[F.when(holds(k), F.lit(k)) for k in range(1, top + 1)])
    chosen = F.coalesce(*[F.when(holds(k), cube(k)) for k in range(1, top + 1)])
    return found.select(*FIELD, "a", "b", level.alias("level"), chosen.alias("cube")).distinct()
