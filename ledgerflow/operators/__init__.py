"""DataFrame -> DataFrame operators: ingest, gate, enrichment, reports, audits and synthetic data."""
