"""pageloom: turn logged paginated JSON API traffic into analysis-ready tables with Spark.

The library reads the call logs of a paginated report service and of Link-header
list APIs, replays the report sessions and link chains, splits page bodies into
records, flattens arbitrarily nested records into path/value leaves, aligns them
into wide tables and writes them as CSV, JSON lines, partitioned Parquet or an
indexed JDBC table.  All functions take and return DataFrames.
"""

__version__ = "0.1.0"
