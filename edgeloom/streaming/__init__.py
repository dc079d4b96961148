"""Structured Streaming variants of the ingest and of the monitors.

Every stream keeps a checkpoint, so a stop and restart neither rereads a
finished file nor loses one, and every sink is written from
``foreachBatch`` in a way that a replayed micro-batch cannot duplicate.
"""
