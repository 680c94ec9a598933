"""End-to-end pipelines that chain operators and write tables, reports and quarantined records to a directory."""
