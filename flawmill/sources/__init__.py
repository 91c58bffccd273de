"""Readers and writers: input tables, archives, XML, JSON lines and stored tables."""
