"""Data quality: validation rules, daily reports, quality gates and quarantine tables."""
