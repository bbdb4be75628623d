"""Utilities that keep query plans parallel and restartable on large or skewed data."""
