"""Shared formulas that must be computed identically across jobs."""
