"""End-to-end jobs and reports.

Every function takes a SparkSession and the folder holding the input tables
(topic_messages, fixed_requests, routed_requests, stored_records, group_offsets,
topic_routes as Parquet), and returns a DataFrame. Jobs that write (topics, record
tables, quarantines, commit logs) write under a new folder in the session's shared
checkpoint folder and return a lazy read of what they stored.
"""
