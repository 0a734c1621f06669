"""Structured Streaming jobs built on the batch operators.

Jobs take a streaming DataFrame (message log, socket, or a replayed table),
write through ``foreachBatch`` or a file sink with a checkpoint, and return a
``DataStreamWriter`` so the caller picks the trigger.  Every ``foreachBatch``
output is written under a folder named by the micro-batch id and replaced on
replay, so a restart from the checkpoint neither repeats nor skips output.
"""
