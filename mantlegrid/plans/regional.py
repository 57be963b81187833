"""Regional reads of all models from a table stored for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid import VARIABLES
from mantlegrid.operators.region_store import read_regions, write_store
from mantlegrid.plans.cells import merged_cells
from mantlegrid.session import output_path
from mantlegrid.sources.tables import sections


def regional_read_store(spark: SparkSession, root: str, cells_per_file: int = 100_000) -> DataFrame:
    """Store the current cells by region, then summarise the region of every request from that store.

    The ends of a request are opposite corners of its region. Requests for
    something that is no variable of the cells are left out.
    """
    path = output_path(spark, "region_store", root)
    write_store(merged_cells(spark, root).select("model_id", "depth_km", "lat", "lon", *VARIABLES), path, cells_per_file)
    requests = sections(spark, root).where(F.col("variable").isin(*VARIABLES))
    columns = ["section_id", "model_id", "variable", "lon0", "lat0", "lon1", "lat1", "r_top_km", "r_bottom_km"]
    return read_regions(spark, path, requests.select(columns), output_path(spark, "staging/region_files", root))
