"""Structured Streaming jobs that incrementally update stored tables as files and events arrive.

Late events must never be dropped, which rules out watermarks, and without watermarks a state store would
grow unbounded. Each job therefore persists its state in tables alongside its results and commits both
atomically.
"""
