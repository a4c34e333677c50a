"""Read-only audit reports and statements over the accounting tables."""
