"""Structured Streaming jobs that load and monitor incoming tickets.

Tickets can arrive weeks late and must never be dropped, so no job here uses a watermark.
"""
