"""Incremental processing: the reading-feed cleaner as a Structured Streaming job."""
