"""Continuous versions of the jobs (Structured Streaming).

Every job here checkpoints its progress and writes each micro-batch to a
folder named after the batch id, overwriting it, so that a batch replayed
after a stop produces the same files once: sinks see every record exactly
once across restarts."""
