"""Readers, report writers, scratch space and atomically updated tables."""
