"""vitrine: clickstream analytics on Spark.

Decodes JSON page events from a Kafka topic (or a dump of it), validates,
deduplicates and enriches them with time, browser, operating system and
country, loads them into a star schema and produces the storefront reports.
Every function is a plain DataFrame transformation, so the same code serves
batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
