"""Streaming jobs.

Each ``start_...`` function takes a streaming DataFrame and a directory for its checkpoint and
output, and returns a `RunningJob`. With ``drain``, the job stops after processing all available
input; otherwise it runs until stopped. When restarted with the same directory and a replayable
source, it resumes with exactly-once semantics.
"""
