"""Batch and streaming analytics for hospital admission records on Apache Spark.

`functions` holds column rules, `sources` the tables, logs and serving tables,
`operators` the DataFrame transformations, `plans` the jobs and reports, and
`streaming` the Structured Streaming jobs.
"""
