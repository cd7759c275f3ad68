"""Readers and writers for sales lines, thresholds, centroids and results."""
