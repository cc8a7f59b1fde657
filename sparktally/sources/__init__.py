"""Readers and cleaners producing the canonical inputs of the operators."""
