"""Structured Streaming jobs that incrementally update tables as files arrive.

Records can arrive months late and must still be processed, so no stream uses a watermark. Each
function returns a writer with its checkpoint inside the store; ``runner`` starts it. The resulting
tables are independent of micro-batch boundaries, arrival order and restarts.
"""
