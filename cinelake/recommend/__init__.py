"""Collaborative filtering: neighborhood methods, association rules, graph algorithms and latent factor models."""
