"""Structured Streaming forms of the jobs.

Streams read the logs from their earliest record on the first run and resume
from their checkpoint afterwards. Sinks are written in ``foreachBatch`` with
the micro-batch id in the output path, so a retried batch overwrites its own
output instead of appending it twice.
"""
