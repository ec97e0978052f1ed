"""Approximations that are much cheaper to compute than the full co-occurrence matrix."""
