"""Publish and refresh derived tables for BI tools."""
