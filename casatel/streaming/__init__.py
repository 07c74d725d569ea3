"""Structured Streaming forms of the ingest, analytics, state and alert jobs.

Every job reads its input with a fixed schema (file source; a broker source
for the message path), keeps offsets and state in a checkpoint, and writes
each micro-batch under a write id named for its epoch, so a replayed epoch
after a restart is skipped by the table store instead of written twice.
"""
