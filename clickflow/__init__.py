"""clickflow: e-commerce clickstream curation and analytics on Apache Spark.

Raw click events land as newline-delimited JSON objects (gzip or plain). The
library classifies and parses the lines, sets malformed ones aside, validates,
drops personal data, casts numbers, adds UTC calendar and revenue columns and
keeps the result as a date-partitioned Parquet table; on that table it offers
revenue, conversion, product, device, geography and traffic reports, ingest
audits and reconciliations, in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
