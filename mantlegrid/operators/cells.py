"""Cleaning and merging of delivered grid cells.

Deliveries arrive in batches; a cell can be delivered twice identically, be
re-sent later with corrected values, or arrive days after its batch.
Missing values come as NaN or the fill value -99999.0. The merge keeps, per
cell, the delivery with the latest ``loaded_at`` (then the larger
``batch_id``), drops rows whose coordinates cannot be valid, and turns the
missing-value markers into NULL. It is one partial-aggregating group-by on
the cell key, so the cells of a large model spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid import FILL_VALUE, VARIABLES
from mantlegrid.functions.values import clean_missing
from mantlegrid.operators.joins import broadcast_if_small

CELL_KEY = ("model_id", "depth_km", "lat", "lon")


def valid_coordinates() -> F.Column:
    """Rows whose latitude lies in [-90, 90] and longitude in [-180, 360]."""
    return (F.abs(F.col("lat")) <= 90) & (F.col("lon") >= -180) & (F.col("lon") <= 360)


def merge_revisions(cells: DataFrame, with_stats: bool = True, extra_keys=()) -> DataFrame:
    """Current cell table: one row per (model_id, depth_km, lat, lon).

    The latest ``loaded_at`` wins, then the larger ``batch_id``. With
    ``with_stats`` the result also carries ``n_deliveries`` (input rows of
    the cell, repeats counted) and ``revised`` (delivered in more than one
    batch). Idempotent: merging the result with itself changes nothing.
    ``extra_keys`` merge separately within each value of those columns.
    """
    valid = cells.where(valid_coordinates())
    latest = F.max(
        F.struct(
            F.col("loaded_at"),
            F.col("batch_id"),
            *[clean_missing(v).alias(v) for v in VARIABLES],
        )
    ).alias("latest")
    aggs = [latest]
    if with_stats:
        aggs += [
            F.count(F.lit(1)).alias("n_deliveries"),
            (F.min("batch_id") != F.max("batch_id")).alias("revised"),
        ]
    merged = valid.groupBy(*extra_keys, *CELL_KEY).agg(*aggs)
    cols = [F.col(k) for k in (*extra_keys, *CELL_KEY)]
    cols += [F.col("latest.batch_id").alias("batch_id"), F.col("latest.loaded_at").alias("loaded_at")]
    cols += [F.col(f"latest.{v}").alias(v) for v in VARIABLES]
    if with_stats:
        cols += [F.col("n_deliveries"), F.col("revised")]
    return merged.select(*cols)


def latest_deliveries(cells: DataFrame) -> DataFrame:
    """One row per cell of already merged rows: that with the latest (loaded_at, batch_id).

    Equal rows of a cell count once, so merging a table with itself changes nothing.
    """
    rest = [c for c in cells.columns if c not in (*CELL_KEY, "loaded_at", "batch_id")]
    best = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("loaded_at", "batch_id", *rest)).alias("_w"))
    return best.select(*[F.col(c) if c in CELL_KEY else F.col(f"_w.{c}").alias(c) for c in cells.columns])


def current_cells(cells: DataFrame) -> DataFrame:
    """Merged cells without the delivery statistics."""
    return merge_revisions(cells, with_stats=False)


def cell_versions(cells: DataFrame) -> DataFrame:
    """Every state a cell has had: its values with the times from and to which they held.

    A delivery that repeats the values before it makes no new version. Of
    deliveries with the same time the one that ``merge_revisions`` keeps
    counts; deliveries without a time belong to no version.
    """
    timed = cells.where(F.col("loaded_at").isNotNull()).withColumn("valid_from", F.col("loaded_at"))
    states = merge_revisions(timed, with_stats=False, extra_keys=("valid_from",))
    in_time = Window.partitionBy(*CELL_KEY).orderBy("valid_from")
    values = F.struct(*VARIABLES)
    changed = states.withColumn("_before", F.lag(values).over(in_time)).where(~values.eqNullSafe(F.col("_before")))
    return changed.select(
        *CELL_KEY,
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        *VARIABLES,
    )


def release_changes(cells: DataFrame) -> DataFrame:
    """What each quarterly release adds, removes or corrects, per model and variable.

    A release at the first day of a quarter holds the latest deliveries loaded
    before it. Only the releases that a cell has deliveries for are compared,
    each with the cell's last state before, so no release is built as a whole.
    Returns released_at, model_id, variable, n_added, n_removed, n_changed and
    max_abs_change (NULL without changes), where any of the counts is above 0.
    """
    release = (F.date_trunc("quarter", "loaded_at") + F.expr("INTERVAL 3 MONTH")).cast("timestamp_ntz")
    states = merge_revisions(cells.withColumn("released_at", release), with_stats=False, extra_keys=("released_at",))
    in_time = Window.partitionBy(*CELL_KEY).orderBy("released_at")
    states = states.withColumn("before", F.lag(F.struct(*VARIABLES)).over(in_time))
    aggs = []
    for v in VARIABLES:
        old, new = F.col(f"before.{v}"), F.col(v)
        aggs += [
            F.count_if(new.isNotNull() & old.isNull()).alias(f"{v}__n_added"),
            F.count_if(new.isNull() & old.isNotNull()).alias(f"{v}__n_removed"),
            F.count_if(new != old).alias(f"{v}__n_changed"),
            F.max(F.when(new != old, F.abs(new - old))).alias(f"{v}__max_abs_change"),
        ]
    fields = ("n_added", "n_removed", "n_changed", "max_abs_change")
    rows = states.groupBy("released_at", "model_id").agg(*aggs)
    each = F.array(*[F.struct(F.lit(v).alias("variable"), *[F.col(f"{v}__{f}").alias(f) for f in fields]) for v in VARIABLES])
    return rows.select("released_at", "model_id", F.inline(each)).where("n_added + n_removed + n_changed > 0")


def filled_variables(cells: DataFrame, variables=VARIABLES) -> DataFrame:
    """Per model, one row per variable that has at least one non-null value."""
    flags = cells.groupBy("model_id").agg(
        *[F.max(F.col(v).isNotNull().cast("int")).alias(v) for v in variables]
    )
    stacked = flags.unpivot("model_id", list(variables), "variable", "filled")
    return stacked.where(F.col("filled") == 1).select("model_id", "variable")


def quarantine_split(cells: DataFrame, models: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejected rows with a reason, rows that pass unchanged).

    Rules in order; the first one that fails names the reason. NaN is not a
    failure. The catalog is small, so it is broadcast when its size allows.
    """
    known = broadcast_if_small(models.select("model_id").distinct().withColumn("_known", F.lit(True)))
    tagged = cells.join(known, "model_id", "left")
    fill = None
    for v in VARIABLES:
        cond = F.coalesce(F.col(v) == F.lit(FILL_VALUE), F.lit(False))
        fill = cond if fill is None else (fill | cond)
    negative = None
    for v in ("vpv", "vph", "vsv", "vsh", "rho"):
        cond = F.coalesce(F.col(v) < 0, F.lit(False))
        negative = cond if negative is None else (negative | cond)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_model"))
        .when(F.abs(F.col("lat")) > 90, F.lit("lat_range"))
        .when((F.col("lon") < -180) | (F.col("lon") > 360), F.lit("lon_range"))
        .when((F.col("depth_km") < 0) | (F.col("depth_km") > 6371), F.lit("depth_range"))
        .when(fill, F.lit("fill_value"))
        .when(negative, F.lit("negative_speed"))
    )
    tagged = tagged.withColumn("reason", reason).drop("_known")
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "model_id", "batch_id", "loaded_at", "depth_km", "lat", "lon", "reason"
    )
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    return rejected, passed


def repeated_delivery_counts(cells: DataFrame) -> DataFrame:
    """Per (model_id, batch_id): input rows, distinct rows and repeats.

    Rows are equal when every column is; Spark's grouping treats NULLs as
    equal and NaN as equal to NaN, which is the wanted rule.
    """
    per_row = cells.groupBy(*cells.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("model_id", "batch_id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
    )


def late_deliveries(cells: DataFrame, lag_seconds: int = 86400) -> DataFrame:
    """Per (model_id, batch_id): rows, rows later than batch start + lag, and the largest delay."""
    start = cells.groupBy("batch_id").agg(F.min("loaded_at").alias("_start"))
    joined = cells.select("model_id", "batch_id", "loaded_at").join(start, "batch_id")
    late = F.col("loaded_at") > F.col("_start") + F.expr(f"INTERVAL {int(lag_seconds)} SECONDS")
    out = joined.groupBy("model_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(late.cast("long")).alias("n_late"),
        F.max("loaded_at").alias("_last"),
        F.min("_start").alias("_start"),
    )
    micros = F.unix_micros(F.col("_last").cast("timestamp")) - F.unix_micros(F.col("_start").cast("timestamp"))
    delay = F.floor(micros / F.lit(1000000))
    return out.select("model_id", "batch_id", "n_rows", "n_late", delay.cast("long").alias("max_delay_s"))


def missing_value_counts(cells: DataFrame) -> DataFrame:
    """Per (model_id, variable): NaN, fill-value, NULL and usable value counts.

    Counted over every input row in one aggregation per model, then turned
    into one row per variable; variables a model never fills are left out.
    """
    aggs = []
    for v in VARIABLES:
        c = F.col(v)
        aggs += [
            F.sum(F.when(F.isnan(c), 1).otherwise(0)).alias(f"{v}__nan"),
            F.sum(F.when(c == F.lit(FILL_VALUE), 1).otherwise(0)).alias(f"{v}__fill"),
            F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"{v}__null"),
            F.count(F.lit(1)).alias(f"{v}__rows"),
        ]
    per_model = cells.groupBy("model_id").agg(*aggs)
    parts = ", ".join(
        f"'{v}', `{v}__nan`, `{v}__fill`, `{v}__null`, `{v}__rows`" for v in VARIABLES
    )
    stacked = per_model.selectExpr(
        "model_id", f"stack({len(VARIABLES)}, {parts}) as (variable, n_nan, n_fill, n_null, n_rows)"
    )
    return stacked.where(F.col("n_rows") > F.col("n_null")).select(
        "model_id",
        "variable",
        F.col("n_nan").cast("long").alias("n_nan"),
        F.col("n_fill").cast("long").alias("n_fill"),
        F.col("n_null").cast("long").alias("n_null"),
        (F.col("n_rows") - F.col("n_nan") - F.col("n_fill") - F.col("n_null")).cast("long").alias("n_ok"),
    )
