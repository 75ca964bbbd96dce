"""Readers that turn landed raw files into catalog tables."""
