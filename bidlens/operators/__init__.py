"""Operators composed from DataFrame primitives: reports, lookups, dedup, top-k, sketches, components."""
