"""Test helpers: synthetic data, file encoders and brute-force reference implementations."""
