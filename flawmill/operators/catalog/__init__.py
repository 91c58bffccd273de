"""Weakness catalogs: version checks, snapshots, and the bronze and silver layers."""
