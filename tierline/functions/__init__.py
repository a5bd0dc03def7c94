"""Column expression helpers for names, hashing, timestamps, paths and strict string conversion."""
