"""Boosted-tree models per site and fold, early stopping, and the model store."""
