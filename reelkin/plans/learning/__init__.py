"""Models trained on ratings and viewings, as baselines and alternatives to the co-occurrence model."""
