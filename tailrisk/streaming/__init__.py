"""Structured Streaming jobs: the live risk job, tick ingest, inspection taps and replays."""
