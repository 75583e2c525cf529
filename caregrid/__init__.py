"""caregrid: clinical-record analytics as lazy Spark DataFrame jobs.

The package loads six raw clinical export tables (patients, encounters,
conditions, allergies, medications, procedures), cleans them with declared
schemas and positional column binding, and computes population, disease,
visit and cost measures over them.  Every measure is a function from
DataFrames to a DataFrame built from Spark's built-in functions, so the
optimizer sees one plan per result and the work scales out with the cluster.

Layout:

* ``caregrid.sources``   - raw table readers, the cleaned-table store, sinks
* ``caregrid.functions`` - shared column expressions (ages, rounding, parsing)
* ``caregrid.operators`` - cleaning rules and the metric catalogue
* ``caregrid.plans``     - load jobs, dashboards and per-query entry points
* ``caregrid.streaming`` - incremental ingest and running monthly counts
"""

__version__ = "0.1.0"
