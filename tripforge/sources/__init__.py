"""Readers, declared schemas, lookups and the landing-area router."""
