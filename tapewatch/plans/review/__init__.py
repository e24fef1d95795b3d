"""The alert lifecycle from creation to regulatory filing, and review reports."""
