"""Extracts that transform normalised source tables into wide reporting tables."""
