"""Structured Streaming sources and jobs over landed transaction files."""
