"""The jobs: cleaning, reports, incremental loads, analytics, audits and models."""
