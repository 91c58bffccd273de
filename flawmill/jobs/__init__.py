"""Batch job entry points. Jobs take storage locations, update persisted tables and are safe to rerun."""
