"""Structured Streaming jobs that update tables as files arrive.

Each job returns a ``DataStreamWriter``: set a trigger and start it, or pass it to
``run_available_now``. Every micro-batch is idempotent, so a job can stop at any point and restart
from the same checkpoint. No job uses a watermark, because late data is always accepted.
"""
