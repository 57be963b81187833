"""mantlegrid: Spark jobs for gridded Earth-model tables.

Models are three-dimensional fields over depth (radius), latitude and
longitude, such as seismic wave speeds and their percent perturbations.
The package turns raw deliveries and text files into one canonical grid
table, derives isotropic averages and perturbations, interpolates
radially and horizontally, transforms coordinates and samples
great-circle cross-sections, all as DataFrame-to-DataFrame Spark jobs.

Layout:
    sources/    reading the input tables and the text lines of raw files
    functions/  column expressions (cleaning, units, geometry)
    operators/  DataFrame -> DataFrame building blocks
    plans/      the named jobs, each a function of (spark, tables_dir)
    streaming/  Structured Streaming and restartable batch ingest
"""

EARTH_RADIUS_M = 6371000.0
"""Radius of the reference sphere in metres; r = EARTH_RADIUS_M - 1000 * depth_km."""

FILL_VALUE = -99999.0
"""Sentinel some deliveries use for a missing value."""

VARIABLES = ("vpv", "vph", "vsv", "vsh", "rho", "eta", "dvp_pct", "dvs_pct")
"""Every per-cell variable a delivery can carry, in table order."""

VELOCITIES = ("vpv", "vph", "vsv", "vsh")
"""The variables that are wave speeds (scaled by the model's unit)."""
