"""Structured Streaming sources and restartable sinks."""
