"""Sources and sinks: the raw zone, the curated lake, CSV files, payloads, manifests, JDBC."""
