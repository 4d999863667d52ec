"""Structured Streaming forms of the operators: stateful processors, idempotent sinks."""
