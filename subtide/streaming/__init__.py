"""Structured Streaming jobs that incrementally update stored results as CRM data arrives.

The jobs use no watermarks: late records are never dropped, and the final result matches the batch
report regardless of arrival order. Every job can be stopped and resumed at any point.
"""
