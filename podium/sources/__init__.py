"""Typed scans, sinks and schemas of the marketplace tables."""
