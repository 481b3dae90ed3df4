"""eventloom: clickstream collection, loading and cleaning on Spark.

Tracking SDKs upload JSON events.  This package turns the captured uploads
and relay-topic messages into a typed, month-partitioned event table, keeps
that table deduplicated and within retention, cleans and enriches page views
(URL normalisation, search terms, traffic exclusion, geolocation, user-agent
classification) and reports on all of it.  Every job is a DataFrame
transform or a Structured Streaming query; nothing is collected to the driver.
"""

__all__ = ["catalog", "schemas"]
