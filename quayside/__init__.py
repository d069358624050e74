"""quayside: request-to-topic-to-table ingestion on Spark DataFrames and Structured Streaming.

The library turns logs of JSON requests into topic messages, reads topics as batches or
streams (with or without a consumer group's saved position), splits message text into
tokens, stamps records with their ingest time and writer tag, and appends them to record
tables. A batch whose write fails can stop the stream, be dropped, or be sent to a
dead-letter topic. It also carries the reports a team running such a service needs:
consumer lag, position resets, redeliveries, per-partition volume, and audits of the
stored table.

Modules:
    functions   column expressions (UTF-8 decoding, literal split, record time text, ...)
    sources     topic logs, record tables and the consumer-group commit log
    operators   DataFrame -> DataFrame transforms that work on batches and streams alike
    streaming   micro-batch delivery with failure policies and replay-safe sinks
    plans       end-to-end jobs and reports that take a data folder and return a DataFrame
"""

__version__ = "0.1.0"
