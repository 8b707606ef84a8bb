"""Continuous jobs on Structured Streaming: delivery landing and area cleaning."""
