"""Relational building blocks: dedupe, lookups, ranks, top-k, stacking, expectations."""
