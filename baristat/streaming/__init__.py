"""Structured Streaming jobs that keep the summaries current as register rows land.

Every job reads a folder of landing files as a stream with a declared schema,
checkpoints its progress and state under a folder the caller gives, and writes
each micro-batch through ``foreachBatch`` into tables that are rewritten one
partition at a time, so a restarted query neither loses nor doubles a row.
"""
