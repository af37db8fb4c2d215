"""Shared test utilities: small datasets, brute-force reference results and comparison helpers."""
