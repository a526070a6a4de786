"""Reusable DataFrame transformations: snapshots, features, encoders, sequences and metrics."""
