"""mobility_lake: a Spark-native lake for station-based bike-share trip data.

Raw landed rows (every value text) become a typed Parquet star schema: a trips fact
table, start- and end-time dimensions, a station dimension, a daily weather dimension and
a region dimension. Around it sit the jobs a data team runs on such a lake: landing-zone
checks, payload flattening, nearest-weather-station enrichment, traffic reports, graph
analytics over the route network, streaming ingest and simple models.

Everything is expressed with DataFrames so that Catalyst plans it and the work scales
with the cluster; see README.md for the module map.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
