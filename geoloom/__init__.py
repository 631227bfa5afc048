"""geoloom: geospatial analytics as Spark DataFrame jobs.

Layers are DataFrames with a geometry struct column (see ``geoloom.functions.geometry``).
Every operator builds a Spark plan from built-in column expressions, joins, aggregations and
windows; numpy runs only inside Arrow batches where a computation cannot be written as
column expressions.
"""

__version__ = "0.1.0"
