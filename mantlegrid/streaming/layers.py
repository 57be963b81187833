"""Layer means that follow deliveries as they stream in.

A corrected value has to leave the mean that it was part of. So the stream
keeps, for every cell and day, the delivery that counted at the end of that
day. This table is merged like the cell table, whatever the order in which
rows arrive. What a day changes in a layer's sums is then the difference
between each cell's value and the one before it, and the running total of these
differences gives the means of all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid import VARIABLES
from mantlegrid.operators.cells import CELL_KEY, merge_revisions
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots
from mantlegrid.sources.tables import grid_cells
from mantlegrid.streaming.cells import CELL_TABLE_COLUMNS, stream_source

DAY_COLUMNS = ["day", *CELL_TABLE_COLUMNS]


def daily_states(deliveries: DataFrame) -> DataFrame:
    """Per cell and day of ``loaded_at`` the delivery that counted at the day's end; merging it again changes nothing."""
    return merge_revisions(deliveries.withColumn("day", F.to_date("loaded_at")), with_stats=False, extra_keys=("day",)).select(*DAY_COLUMNS)


def running_layer_means(states: DataFrame) -> DataFrame:
    """(model_id, depth_km, variable, day, mean, n) of every layer at the end of each day that brought deliveries for it."""
    cell = Window.partitionBy(*CELL_KEY).orderBy("day")
    before = states.withColumn("before", F.lag(F.struct(*VARIABLES)).over(cell))
    changes = []
    for v in VARIABLES:
        old = F.col(f"before.{v}")
        changes += [
            F.sum(F.coalesce(v, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))).alias(f"{v}__sum"),
            F.sum(F.col(v).isNotNull().cast("long") - F.coalesce(old.isNotNull(), F.lit(False)).cast("long")).alias(f"{v}__n"),
        ]
    days = before.groupBy("model_id", "depth_km", "day").agg(*changes)
    layer = Window.partitionBy("model_id", "depth_km").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.struct(F.lit(v).alias("variable"), F.sum(f"{v}__sum").over(layer).alias("sum"), F.sum(f"{v}__n").over(layer).alias("n")) for v in VARIABLES]
    long = days.select("model_id", "depth_km", "day", F.array(*totals).alias("totals")).select("model_id", "depth_km", "day", F.inline("totals"))
    return long.where("n > 0").select("model_id", "depth_km", "variable", "day", (F.col("sum") / F.col("n")).alias("mean"), "n")


def stream_layer_means(spark: SparkSession, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the delivery stream to the end of the available files and return the layer means of every day.

    Progress is kept by the stream's checkpoint; a micro-batch that is
    repeated after a restart rewrites its own change of the table.
    """
    deliveries = grid_cells(spark, root)
    table = output_path(spark, "layer_stream/changes", root)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        snapshots.write_change(daily_states(batch), table, epoch_id, daily_states, cluster_by="model_id")

    stream = stream_source(spark, root, "grid_cells", deliveries.schema, files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", output_path(spark, "layer_stream/checkpoint", root))
    writer.trigger(availableNow=True).start().awaitTermination()

    def merge(rows: DataFrame) -> DataFrame:  # all days of a cell in one task, as the running means need them
        return daily_states(rows.repartition(*CELL_KEY))

    return running_layer_means(snapshots.read_changes(spark, table, daily_states(deliveries).schema, merge))
