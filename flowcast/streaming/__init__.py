"""Structured Streaming jobs: continuous ingest and continuously maintained keyed state.

Streams read delivered feed files from a folder (any delivery order) and are
run with a checkpoint location, so a stopped stream resumes where it left off.
"""
