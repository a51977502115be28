"""Structured Streaming jobs.

Each job has three functions. ``follow_*`` takes streaming DataFrames and returns a writer that can
be started with any trigger. ``read_*`` reads the job's output. ``stream_*`` processes all available
data and returns the result.

Reports can arrive days late and must still be processed, so no job sets a watermark or drops late
data. Every sink is idempotent, which makes restarting from a checkpoint safe.
"""
