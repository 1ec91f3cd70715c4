"""Jobs: each reads the monitor's tables from a root folder and composes operators.

Every job is a function ``(spark, root) -> DataFrame`` so it can be scheduled,
tested or benchmarked the same way. Jobs that write (history appends, the
outbox, exports, streams) write under the session's shared checkpoint folder
and return what they read back.
"""
