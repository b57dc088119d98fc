"""Structured Streaming entry points.

Each takes a ``progress`` checkpoint directory and resumes from it. Without ``trigger_seconds`` it processes
all available data and returns; with it, it runs until stopped.
"""
