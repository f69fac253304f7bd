"""Structured Streaming jobs over the document topic and watched folders.

Every job takes a checkpoint folder; restarting with the same folder resumes
where the last run stopped.  Sinks are exactly-once: the file sink commits
through its own log, and ``foreachBatch`` writers replace the output of a
batch id, so a replayed batch overwrites rather than duplicates.
Repeated deliveries are removed with streaming deduplication on the
message position, whose state holds only the key columns.
"""
