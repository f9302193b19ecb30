"""Batch jobs and reports. Each takes a session and a location, and returns a DataFrame."""
