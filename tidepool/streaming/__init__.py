"""Structured Streaming forms of the jobs, their keyed state, stream sources and replays."""
