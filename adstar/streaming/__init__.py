"""Structured Streaming over a landing folder of JSON payload files (see ``landing``)."""
