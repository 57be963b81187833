"""Vertical profiles of anomalies under every map column: regions of similar ones, and main patterns.

Profiles are as long as a model has layers. Everything that grows with the map
stays in Spark: a pass over the profiles returns sums per model, and only what
is as large as regions or layers times layers is solved in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.sources import snapshots

COLUMN = ["model_id", "lat", "lon"]

SEED_COLUMNS = 5000
"""Columns per model (about) in which the first centres are looked for; all columns take part in the rounds after that."""

STARTS = 24
"""Sets of first centres that are tried."""

ROUNDS = 30
LEAST_GAIN = 1e-3
"""Rounds end when they lower a model's sum of squares by less than this share."""

BLOCK_COLUMNS = 20000
"""Columns that are held at a time when their strengths are computed."""


def column_profiles(anomalies: DataFrame, grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(profiles, layers) of every model for one anomaly variable.

    Layers are the depths at which more than half of the model's map columns
    have an anomaly: (model_id, depths, n_columns), depths ascending. A profile
    holds a column's anomalies at these depths: (model_id, lat, lon, profile).
    Columns without one of them are left out. ``grid``: all cells of the
    models, without the repeated meridian.
    """
    size = grid.select(*COLUMN).distinct().groupBy("model_id").agg(F.count(F.lit(1)).alias("n_columns"))
    filled = anomalies.groupBy("model_id", "depth_km").agg(F.count(F.lit(1)).alias("n")).join(size, "model_id").where("2 * n > n_columns")
    layers = filled.groupBy("model_id").agg(F.array_sort(F.collect_set("depth_km")).alias("depths"), F.first("n_columns").alias("n_columns"))
    chosen = anomalies.join(filled.select("model_id", "depth_km"), ["model_id", "depth_km"], "left_semi")
    found = chosen.groupBy(*COLUMN).agg(F.array_sort(F.collect_list(F.struct("depth_km", "pct"))).alias("found"))
    found = found.join(layers, "model_id").where(F.size("found") == F.size("depths"))
    return found.select(*COLUMN, F.col("found.pct").alias("profile")), layers


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (n, k), with differences taken first so that equal profiles are at 0."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def first_centres(points: np.ndarray, regions: int, seed: int = 1) -> np.ndarray:
    """The best of several k-means runs, each from centres drawn far from one another."""
    rng, best = np.random.default_rng(seed), (np.inf, points[:1])
    points, copies = np.unique(points, axis=0, return_counts=True)
    regions = min(regions, len(points))
    for _ in range(STARTS):
        centres = points[[rng.choice(len(points), p=copies / copies.sum())]]
        while len(centres) < regions:
            chance = copies * squared(points, centres).min(axis=1)
            # Of a few draws the one that helps most is kept.
            draws = rng.choice(len(points), min(8, len(points)), p=chance / chance.sum())
            after = [(copies * np.minimum(squared(points, centres).min(axis=1), squared(points, points[[d]])[:, 0])).sum() for d in draws]
            centres = np.vstack([centres, points[draws[int(np.argmin(after))]]])
        for _ in range(ROUNDS):
            apart = squared(points, centres)
            nearest, before = apart.argmin(axis=1), centres.copy()
            for k in np.unique(nearest):
                mine = nearest == k
                centres[k] = np.average(points[mine], axis=0, weights=copies[mine])
            if np.allclose(before, centres, rtol=0, atol=1e-12):
                break
        total = float((copies * squared(points, centres).min(axis=1)).sum())
        if total < best[0]:
            best = total, centres
    return best[1]


def _by_model(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Rows of one model at a time, with their profiles as a matrix."""
    for batch in batches:
        models = batch.column(0).to_numpy()
        for model in np.unique(models):
            part = batch.filter(pa.array(models == model))
            yield int(model), part, part.column(3).flatten().to_numpy().reshape(part.num_rows, -1)


Centres = dict[int, np.ndarray]


def _sums(centres: Centres, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per model and region: sums of the profiles, then their number and their squared distances."""
    totals = {}
    for model, _, points in _by_model(batches):
        apart = squared(points, centres[model])
        nearest = apart.argmin(axis=1)
        for k in np.unique(nearest):
            mine = nearest == k
            row = np.concatenate([points[mine].sum(axis=0), [mine.sum(), apart[mine, k].sum()]])
            totals[model, int(k)] = totals.get((model, int(k)), 0) + row
    for (model, k), row in totals.items():
        columns = {"model_id": [model] * len(row), "region": [k] * len(row), "entry": np.arange(len(row)), "total": row}
        yield pa.RecordBatch.from_pandas(pd.DataFrame(columns).astype({"region": "int32", "entry": "int32"}), preserve_index=False)


def _regions(centres: Centres, means: Centres, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The region of every column, and how far its profile is from the region's mean."""
    for model, part, points in _by_model(batches):
        nearest = squared(points, centres[model]).argmin(axis=1)
        distance = np.sqrt(((points - means[model][nearest]) ** 2).sum(axis=1))
        columns = [*part.columns[:3], pa.array(nearest.astype(np.int32)), pa.array(distance), part.column(3)]
        yield pa.RecordBatch.from_arrays(columns, names=[*COLUMN, "region", "distance", "profile"])


def profile_regions(profiles: DataFrame, regions: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Divide each model's columns into regions of similar profiles (k-means).

    Returns (model_id, lat, lon, region, distance) with the distance from the
    mean profile of the region, and (model_id, region, n_columns, profile) with
    these means. Models with fewer distinct profiles than ``regions`` get as
    many regions; none is empty and equal profiles share one. What reaches the
    driver is one profile per region. ``folder`` takes the intermediate tables.
    """
    spark = profiles.sparkSession
    profiles = snapshots.stage(spark, profiles, f"{folder}/profiles")
    sizes = profiles.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.pmod(F.xxhash64("lat", "lon"), F.lit(1_000_000)) < F.lit(1_000_000.0 * SEED_COLUMNS) / F.col("n")

    def start(columns: pd.DataFrame) -> pd.DataFrame:
        centres = first_centres(np.stack(columns.sort_values(["lat", "lon"])["profile"].to_numpy()), regions)
        return pd.DataFrame({"model_id": columns["model_id"].iloc[0], "centre": list(centres)})

    seeds = profiles.join(sizes, "model_id").where(drawn).groupBy("model_id").applyInPandas(start, "model_id long, centre array<double>")
    found: dict[int, list] = {}
    for row in seeds.collect():
        found.setdefault(row.model_id, []).append(row.centre)
    centres = {model: np.array(rows) for model, rows in found.items()}

    rounds, before = 0, {}
    while True:
        means, counts, inertia = _means(profiles, centres)
        if _fill_up(profiles, centres, counts, inertia, regions):  # lowers the sum of squares, so this ends
            continue
        rounds += 1
        if rounds == ROUNDS or all(inertia[m] >= (1 - LEAST_GAIN) * before.get(m, np.inf) for m in centres):
            break
        before, centres = inertia, means
    members = profiles.mapInArrow(partial(_regions, centres, means), "model_id long, lat double, lon double, region int, distance double, profile array<double>")
    rows = [(m, k, int(counts[m][k]), means[m][k].tolist()) for m in means for k in range(len(means[m]))]
    return members.drop("profile"), spark.createDataFrame(rows, "model_id long, region int, n_columns long, profile array<double>")


def _means(profiles: DataFrame, centres: Centres) -> tuple[Centres, Centres, dict[int, float]]:
    """Mean profile and size of the regions around the centres, and each model's sum of squared distances."""
    sums = {m: np.zeros((len(c), c.shape[1] + 2)) for m, c in centres.items()}
    totals = profiles.mapInArrow(partial(_sums, centres), "model_id long, region int, entry int, total double")
    for row in totals.groupBy("model_id", "region", "entry").agg(F.sum("total").alias("total")).collect():
        sums[row.model_id][row.region, row.entry] = row.total
    counts = {m: s[:, -2] for m, s in sums.items()}
    means = {m: np.where(counts[m][:, None] > 0, s[:, :-2] / np.maximum(counts[m], 1)[:, None], centres[m]) for m, s in sums.items()}
    return means, counts, {m: float(s[:, -1].sum()) for m, s in sums.items()}


def _fill_up(profiles: DataFrame, centres: Centres, counts: Centres, inertia: dict[int, float], regions: int) -> bool:
    """Give empty and missing regions the profile that is farthest from its centre, while there is one."""
    short = [m for m in centres if (counts[m] == 0).any() or (len(centres[m]) < regions and inertia[m] > 0)]
    if not short:
        return False
    rows = profiles.where(F.col("model_id").isin(short)).mapInArrow(
        partial(_regions, centres, centres), "model_id long, lat double, lon double, region int, distance double, profile array<double>"
    )
    for row in rows.groupBy("model_id").agg(F.max(F.struct("distance", "profile")).alias("far")).collect():
        filled = centres[row.model_id][counts[row.model_id] > 0]
        centres[row.model_id] = np.vstack([filled, row.far.profile]) if row.far.distance > 0 else filled
    return True


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per model: area-weighted sums of 1, a_i and a_i a_j, as entries i <= j of one matrix; a_0 is 1."""
    sums = {}
    for model, part, points in _by_model(batches):
        lat = part.column(1).to_numpy()
        area = np.where(np.abs(lat) == 90, 0.0, np.cos(np.radians(lat)))
        points = np.column_stack([np.ones(len(points)), points])
        sums[model] = sums.get(model, 0) + (points * area[:, None]).T @ points
    for model, matrix in sums.items():
        i, j = np.triu_indices(len(matrix))
        rows = pd.DataFrame({"model_id": model, "i": i.astype(np.int32), "j": j.astype(np.int32), "total": matrix[i, j]})
        yield pa.RecordBatch.from_pandas(rows, preserve_index=False)


def profile_patterns(profiles: DataFrame, least_share: float = 1e-6) -> DataFrame:
    """(model_id, pattern, variance, share, loadings, means): principal components of each model's profiles.

    Columns weigh by their area. Patterns are numbered from 1 by falling
    variance; those with at most ``least_share`` of the total are left out.
    ``loadings`` and ``means`` have one entry per layer. Models whose profiles
    do not vary, or lie at the poles only, have no pattern.
    """
    sums = profiles.mapInArrow(_moments, "model_id long, i int, j int, total double")
    sums = sums.groupBy("model_id", "i", "j").agg(F.sum("total").alias("total"))

    def solve(entries: pd.DataFrame) -> pd.DataFrame:
        n = int(entries["j"].max()) + 1
        matrix = np.zeros((n, n))
        matrix[entries["i"], entries["j"]] = matrix[entries["j"], entries["i"]] = entries["total"]
        names = ["model_id", "pattern", "variance", "share", "loadings", "means"]
        if matrix[0, 0] <= 0:
            return pd.DataFrame(columns=names)
        mean = matrix[0, 1:] / matrix[0, 0]
        variance, vectors = np.linalg.eigh(matrix[1:, 1:] / matrix[0, 0] - np.outer(mean, mean))
        variance, vectors = np.maximum(variance[::-1], 0), vectors[:, ::-1]
        kept = np.flatnonzero(variance > least_share * variance.sum())
        model = entries["model_id"].iloc[0]
        return pd.DataFrame([(model, k + 1, variance[k], variance[k] / variance.sum(), vectors[:, k], mean) for k in kept], columns=names)

    return sums.groupBy("model_id").applyInPandas(
        solve, "model_id long, pattern int, variance double, share double, loadings array<double>, means array<double>"
    )


def pattern_strengths(profiles: DataFrame, patterns: DataFrame) -> DataFrame:
    """(model_id, lat, lon, pattern, strength) of every column and pattern of its model.

    Columns are dealt into blocks of bounded size, each with the patterns of its model.
    """
    blocks = profiles.groupBy("model_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_COLUMNS).alias("blocks"))
    dealt = profiles.join(blocks, "model_id").withColumn("block", F.pmod(F.xxhash64("lat", "lon"), "blocks")).drop("blocks")
    copies = patterns.join(blocks, "model_id").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")

    def strengths(columns: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if columns.empty or known.empty:
            return pd.DataFrame(columns=[*COLUMN, "pattern", "strength"])
        known = known.sort_values("pattern")
        apart = np.stack(columns["profile"].to_numpy()) - known["means"].iloc[0]
        strength = apart @ np.stack(known["loadings"].to_numpy()).T
        rows = columns[COLUMN].loc[columns.index.repeat(len(known))].reset_index(drop=True)
        return rows.assign(pattern=np.tile(known["pattern"].to_numpy(), len(columns)), strength=strength.ravel())

    both = dealt.groupBy("model_id", "block").cogroup(copies.groupBy("model_id", "block"))
    return both.applyInPandas(strengths, "model_id long, lat double, lon double, pattern int, strength double")
