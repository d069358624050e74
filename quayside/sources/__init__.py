"""Where messages and records live: topic logs, record tables and the commit log.

Formats and options are parameters. Offline, a topic log and a record table are Parquet
folders handled by Spark's own file source and sink; with the connectors installed the
same code reads and writes Kafka topics and Cassandra tables.
"""
