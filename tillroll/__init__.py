"""tillroll: customer analytics on retail invoice lines, built on Spark.

The library turns landed invoice-line files into per-customer Recency,
Frequency and Monetary (RFM) measures, traces workflow runs back to the file
notification that started them through JSON audit records, and runs the same
work either as batch jobs or as Structured Streaming jobs over arriving files.

Everything is expressed with the DataFrame API so that Catalyst can push
filters into scans, prune columns and plan partial aggregation.
"""
