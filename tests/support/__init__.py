"""Shared test utilities: row builders, comparison helpers and edge-case tables."""
