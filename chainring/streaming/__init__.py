"""Streaming jobs that process input incrementally.

Uploads can be duplicated or arrive days late, and late rows must not be dropped. A watermark therefore
cannot bound the state, and Spark's state store would have to retain every sample key indefinitely.
These jobs keep their state in persisted tables instead. Each micro-batch reads only the affected days
and keys, and each write is committed under the batch ID, so replaying a batch is idempotent.
"""
