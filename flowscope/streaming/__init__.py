"""Long-running Structured Streaming jobs built from the batch operators.

Every sink is written with ``foreachBatch`` into a folder named by the
micro-batch id and overwritten there, so a batch replayed after a failure or
restart replaces its first attempt: with the checkpointed source offsets
this gives each input row exactly once in the output.
"""
