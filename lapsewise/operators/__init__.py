"""Relational jobs over sales lines: cleaning, profiles, labels, features, reports."""
