"""Structured Streaming entry points. Each ingests new files from a directory and resumes from a checkpoint."""
