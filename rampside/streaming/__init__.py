"""Structured Streaming jobs that incrementally update stored tables as flight data arrives.

The jobs use no watermarks because rows can arrive days late and must still be processed.
"""
