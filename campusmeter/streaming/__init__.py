"""Structured Streaming jobs that update tables incrementally as files arrive.

None of these jobs uses a watermark, because late data is always accepted. Each result is instead built
from state with an order-independent merge, so batch boundaries, late data and restarts cannot change it.
"""
