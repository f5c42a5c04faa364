"""Tables and reports updated incrementally by Structured Streaming as feed files arrive.

Messages may be late, out of order or duplicated, and none may be dropped, so no watermark is used.
State is therefore stored in Parquet tables, and each micro-batch rewrites only the affected keys.
Batch n writes version n + 1 of every table from versions up to n, which makes replays idempotent:
a batch replayed after a restart writes only what is still missing.
"""
