"""Structured Streaming jobs over the action log as it arrives.

The log arrives as files in a landing folder, read with a declared schema by
Spark's file source; the query checkpoint records which files each micro-batch
took, so a restarted query resumes where it stopped.

Appended rows (the deduplicated log, the enriched actions) go through Spark's
file sink, whose commit log makes every micro-batch appear exactly once.

Running results (scores, counts, tags) are folders with one sub-folder per
micro-batch (``batch_no=<id>``) holding that batch's full snapshot, or the keys
it changed. A batch writes only its own sub-folder, replacing it whole, so a
batch run again after a failure replaces what its first attempt left; readers
take the newest snapshot (or the newest row per key).
"""
