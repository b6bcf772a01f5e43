"""Relational building blocks that Spark has no single operator for: skew-safe row numbering,
exact quantiles, ranked top-k, deterministic hash splits and keyed deduplication."""
