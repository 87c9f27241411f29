"""Read-only audits of landed files, queued messages and staging tables."""
