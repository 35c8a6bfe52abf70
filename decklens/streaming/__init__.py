"""Structured Streaming jobs that update stored tables as logs and runs arrive.

Runs can arrive months late, so no job sets a watermark or drops late records. Each function starts a query
that processes the available data and then stops, or keeps running if given a trigger `interval`.
"""
