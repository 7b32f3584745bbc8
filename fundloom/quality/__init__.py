"""Profiling, rule-driven cleaning, integrity checks and the audit trail."""
