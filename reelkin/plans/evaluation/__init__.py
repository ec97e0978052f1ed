"""Evaluation of model cost and recommendation quality."""
