"""Incremental updates to stored ratings, models, titles and lists."""
