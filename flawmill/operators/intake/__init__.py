"""Requests from code editors: workspace uploads, script submissions and ticket polls."""
