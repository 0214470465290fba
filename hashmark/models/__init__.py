"""Fitting, scoring and evaluating the winner, spread and over/under models."""
