"""Structured Streaming jobs that keep tables, summaries and alerts up to date as rows arrive.

Corrections and missing counts can arrive months late, so no job uses a watermark or drops late
data. Every job can be stopped and restarted without losing or duplicating output.
"""
