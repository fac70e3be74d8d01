"""Tests for the corpus operators. All texts, identifiers and conversations are synthetic."""
