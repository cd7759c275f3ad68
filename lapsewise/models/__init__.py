"""Fitted steps: scalers, k-means segmentation, hierarchy, PCA, churn classifier, metrics."""
