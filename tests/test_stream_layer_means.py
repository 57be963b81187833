"""Running layer means against means taken anew for every day, in any order of arrival."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mantlegrid.operators.cells import current_cells, valid_coordinates
from mantlegrid.operators.layers import layer_means
from mantlegrid.session import OUTPUT_DIR_CONF
from mantlegrid.streaming.layers import stream_layer_means


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_means_of_every_day(spark, data_dir, tmp_path, source):
    """The table arrives as files in mixed order, a part of them only after a first run."""
    cells = spark.read.parquet(f"{data_dir}/{source}/grid_cells.parquet").where("model_id in (1, 1001, 1005)")
    folder = f"{tmp_path}/grid_cells.parquet"
    parts = cells.withColumn("part", F.pmod(F.xxhash64("lat", "loaded_at"), F.lit(4)))
    spark.conf.set(OUTPUT_DIR_CONF, f"{tmp_path}/out")
    try:
        for part in (2, 0, 3, 1):
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
            if part in (0, 1):
                found = stream_layer_means(spark, str(tmp_path)).toPandas()
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    keys = ["model_id", "depth_km", "variable"]
    days = [r[0] for r in cells.select(F.to_date("loaded_at")).distinct().collect()]
    assert not found.duplicated([*keys, "day"]).any() and set(found["day"]) == set(days)
    for day in sorted(days)[:: max(1, len(days) // 6)] + [max(days)]:
        until = cells.where(F.to_date("loaded_at") <= day)
        touched = cells.where((F.to_date("loaded_at") == day) & valid_coordinates()).select("model_id", "depth_km").distinct()
        wanted = layer_means(current_cells(until)).join(touched, ["model_id", "depth_km"]).toPandas()
        both = wanted.merge(found[found["day"] == day], on=keys, suffixes=("", "_found"))
        assert len(both) == len(wanted) == (found["day"] == day).sum()
        assert both["n"].equals(both["n_found"]) and both["mean_found"].to_numpy() == pytest.approx(both["mean"].to_numpy(), rel=1e-9, abs=1e-9)
