"""aptfeed: collect and prepare apartment sale records from an XML feed with Spark.

The package builds the region dimension from the legal code master, plans and
fetches feed requests per region and month, parses stored responses into a
clean trade table with invalid items quarantined, and keeps the first and last
trade date collected per region, in batch or with Structured Streaming.

Layout: ``functions`` (column expressions), ``operators`` (DataFrame
transforms), ``sources`` (scans and sinks), ``plans`` (end-to-end jobs and
reports), ``streaming`` (continuous ingest and coverage).
"""
