"""Interpolation as weight tables joined to the cube.

Every interpolation here is linear in the cell values: a target value is
``sum(w * v)`` over a few source cells whose weights depend on the axes
only. Weights are therefore built on axis-sized tables, joined to the
cube on integer indices (or the exact coordinate the axis came from), and
summed by a partial-aggregating group-by. A target is NULL when one of the
source cells it needs is absent or NULL, including cells with weight 0.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def count_at_most(axis: Column, x: Column) -> Column:
    """Number of values of the ascending array ``axis`` that are <= x (binary search).

    The search takes one step per binary digit of the axis size, so it ends
    for an axis of any length.
    """
    n = F.size(axis)
    init = F.struct(F.lit(0).alias("lo"), n.alias("hi"))

    def step(s, _i):
        mid = F.floor((s["lo"] + s["hi"]) / 2).cast("int")
        go_right = F.element_at(axis, mid + 1) <= x
        moved = F.when(
            go_right, F.struct((mid + 1).alias("lo"), s["hi"].alias("hi"))
        ).otherwise(F.struct(s["lo"].alias("lo"), mid.alias("hi")))
        return F.when(s["lo"] < s["hi"], moved).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.length(F.bin(n))), init, step)["lo"]


def with_bracket(df: DataFrame, name: str, axis: Column, x: Column) -> DataFrame:
    """Add struct column ``name`` = (j, t): axis[j] <= x < axis[j+1], or the end pair beyond the ends.

    ``t = (x - axis[j]) / (axis[j+1] - axis[j])`` lies outside [0, 1] when
    extrapolating; NULL for axes with fewer than two values. The search
    runs once per row into its own column, so later references to j and t
    do not repeat it.
    """
    n = F.size(axis)
    df = df.withColumn(f"{name}_cnt", count_at_most(axis, x))
    j = F.least(F.greatest(F.col(f"{name}_cnt") - 1, F.lit(0)), n - 2).cast("int")
    df = df.withColumn(f"{name}_j", j)
    jc = F.col(f"{name}_j")
    a0 = F.element_at(axis, jc + 1)
    a1 = F.element_at(axis, jc + 2)
    t = (x - a0) / (a1 - a0)
    df = df.withColumn(name, F.when(n >= 2, F.struct(jc.alias("j"), t.alias("t"))))
    return df.drop(f"{name}_cnt", f"{name}_j")


def nearest_layer_pairs(axis: DataFrame, targets: DataFrame, rule: str = "nearest") -> DataFrame:
    """Two source layers per target radius and their linear weights.

    ``axis``: (model_id, depth_km, r) of existing layers; ``targets``:
    (model_id, target_depth_km, target_r). ``rule="nearest"`` takes the
    two layers nearest in r; ``rule="ends"`` the two highest radii for a
    target above the model's middle and the two lowest otherwise. The
    value is v0 + (r - r0)(v1 - v0)/(r1 - r0), i.e. weights 1-t and t.
    Axis-sized tables only: one window per (model, target).
    """
    pairs = targets.join(axis, "model_id")
    if rule == "nearest":
        order = [F.abs(F.col("r") - F.col("target_r")).asc(), F.col("r").desc()]
    else:
        top = Window.partitionBy("model_id", "target_depth_km")
        mid = (F.max("r").over(top) + F.min("r").over(top)) / 2
        pairs = pairs.withColumn("_up", F.col("target_r") >= mid)
        order = [F.when(F.col("_up"), -F.col("r")).otherwise(F.col("r")).asc()]
    w = Window.partitionBy("model_id", "target_depth_km").orderBy(*order)
    chosen = pairs.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= 2)
    w2 = Window.partitionBy("model_id", "target_depth_km")
    chosen = (
        chosen.withColumn("_r0", F.min("r").over(w2))
        .withColumn("_r1", F.max("r").over(w2))
        .withColumn("_n", F.count(F.lit(1)).over(w2))
        .where(F.col("_n") == 2)
    )
    t = (F.col("target_r") - F.col("_r0")) / (F.col("_r1") - F.col("_r0"))
    weight = F.when(F.col("r") == F.col("_r1"), t).otherwise(F.lit(1.0) - t)
    return chosen.select(
        "model_id",
        "target_depth_km",
        "target_r",
        F.col("depth_km").alias("src_depth_km"),
        weight.alias("w"),
    )


def apply_layer_weights(
    cube: DataFrame, weights: DataFrame, variables, needed: int | None = None, n_col: str | None = None
) -> DataFrame:
    """Target layers from weighted source layers, per (model, target depth, lat, lon).

    ``weights``: (model_id, target_depth_km, src_depth_km, w[, n_col]).
    The join with the few weights keeps only the source layers that feed a
    target, then one group-by sums. A target is NULL if any source value is missing.
    """
    cols = ["model_id", "depth_km", "lat", "lon", *variables]
    joined = cube.select(*cols).join(
        F.broadcast(weights.withColumnRenamed("src_depth_km", "depth_km")), ["model_id", "depth_km"]
    )
    need = F.lit(needed) if needed is not None else F.first(n_col)
    aggs = [F.when(F.count(v) == need, F.sum(F.col("w") * F.col(v))).alias(v) for v in variables]
    return (
        joined.groupBy("model_id", "target_depth_km", "lat", "lon")
        .agg(*aggs)
        .withColumnRenamed("target_depth_km", "depth_km")
    )


def spline_weights(x: np.ndarray, xt: float) -> np.ndarray:
    """Weights w with s(xt) = w . y for the not-a-knot cubic spline through (x, y).

    ``x`` strictly ascending. Beyond the knots the end polynomial is
    continued. Three knots give the parabola through them, two the line.
    """
    x = np.asarray(x, dtype="float64")
    n = x.size
    if n < 2:
        raise ValueError("a spline needs at least two knots")
    if n == 2:
        t = (xt - x[0]) / (x[1] - x[0])
        return np.array([1.0 - t, t])
    if n == 3:
        w = np.empty(3)
        for i in range(3):
            others = [x[k] for k in range(3) if k != i]
            w[i] = np.prod([(xt - o) / (x[i] - o) for o in others])
        return w
    h = np.diff(x)
    a = np.zeros((n, n))
    b = np.zeros((n, n))
    # Interior rows: continuity of the first derivative, in second-derivative form.
    for i in range(1, n - 1):
        a[i, i - 1] = h[i - 1]
        a[i, i] = 2.0 * (h[i - 1] + h[i])
        a[i, i + 1] = h[i]
        b[i, i + 1] += 6.0 / h[i]
        b[i, i] -= 6.0 / h[i] + 6.0 / h[i - 1]
        b[i, i - 1] += 6.0 / h[i - 1]
    # Not-a-knot: the third derivative is continuous at the second and second-last knot.
    a[0, 0], a[0, 1], a[0, 2] = -1.0 / h[0], 1.0 / h[0] + 1.0 / h[1], -1.0 / h[1]
    a[-1, -3], a[-1, -2], a[-1, -1] = -1.0 / h[-2], 1.0 / h[-2] + 1.0 / h[-1], -1.0 / h[-1]
    m = np.linalg.solve(a, b)
    k = int(np.clip(np.searchsorted(x, xt, side="right") - 1, 0, n - 2))
    hk = h[k]
    left, right = x[k + 1] - xt, xt - x[k]
    e = np.eye(n)
    return (
        m[k] * left**3 / (6 * hk)
        + m[k + 1] * right**3 / (6 * hk)
        + (e[k] / hk - m[k] * hk / 6) * left
        + (e[k + 1] / hk - m[k + 1] * hk / 6) * right
    )


def cubic_layer_weights(axis: DataFrame, targets: DataFrame) -> DataFrame:
    """Spline weights of every layer for each target radius.

    ``axis``: (model_id, depth_km, r); ``targets``: (model_id,
    target_depth_km, target_r). Solved per model on its axis only (an
    axis-sized group), so the cube never leaves Spark's executors.
    Output: (model_id, target_depth_km, src_depth_km, w, n_layers).
    """
    rows = targets.join(axis, "model_id").select(
        "model_id", "target_depth_km", "target_r", "depth_km", "r"
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("r")
        x = pdf["r"].to_numpy()
        w = spline_weights(x, float(pdf["target_r"].iloc[0]))
        return pd.DataFrame(
            {
                "model_id": pdf["model_id"].to_numpy(),
                "target_depth_km": pdf["target_depth_km"].to_numpy(),
                "src_depth_km": pdf["depth_km"].to_numpy(),
                "w": w,
                "n_layers": np.full(len(pdf), len(pdf), dtype="int64"),
            }
        )

    schema = "model_id long, target_depth_km double, src_depth_km double, w double, n_layers long"
    # Ship the solver by value so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return rows.groupBy("model_id", "target_depth_km").applyInPandas(solve, schema)
