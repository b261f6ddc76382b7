"""Structured Streaming: incrementally update counts, tables and scores as files arrive."""
