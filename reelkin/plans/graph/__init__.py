"""Iterative graph algorithms on the item graph, in which items are linked by common raters."""
