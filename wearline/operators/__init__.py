"""Operators shared across jobs: engine histories, scoring, and skew handling."""
