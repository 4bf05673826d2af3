"""Structured Streaming jobs over the event log read as a stream of daily batches."""
