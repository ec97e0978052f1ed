"""Recommendation lists and rating estimates formatted for serving."""
