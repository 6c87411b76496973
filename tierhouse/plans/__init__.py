"""Retail table definitions and the pipelines that build them layer by layer."""
