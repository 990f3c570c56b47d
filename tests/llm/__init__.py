"""Tests for the corpus operators. All texts, credentials and insults in them are synthetic."""
