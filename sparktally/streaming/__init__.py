"""Structured Streaming jobs over item streams, with checkpointed state.

Every job reads a streaming DataFrame with the columns of the received stream
(``seq, port, batch_time, item``) and writes idempotently: file sinks are
exactly-once through their commit log, and ``foreachBatch`` writers overwrite
the output of their own ``batch_id``, so a batch replayed after a restart
replaces, never adds.
"""
