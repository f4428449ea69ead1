"""Composite plans: the curated catalog datasets, their gates, publishing and audits."""
