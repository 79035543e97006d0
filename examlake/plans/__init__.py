"""DataFrame-level plans: curation, reports, audits, publishing and models."""
