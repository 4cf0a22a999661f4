"""Helpers for discovering and validating stored data. Jobs handle their own reads and writes."""
