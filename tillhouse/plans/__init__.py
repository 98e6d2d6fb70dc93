"""Multi-table pipelines: the full build and write-audit-publish for orders."""
