"""Structured Streaming jobs that consume the message feed.

Messages can arrive months late and must still be processed, so no job sets a watermark. Results
are independent of batch boundaries, batch order and restarts.
"""
