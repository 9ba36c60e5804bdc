"""Structured Streaming jobs that process new files in the lake.

Orders can arrive days or weeks late and must all be processed, so no stream uses a watermark
that would drop rows or evict state.
"""
