"""Frame-level operators: realignment, keyed deduplication, seeding and audits."""
