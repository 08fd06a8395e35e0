"""Test data, row comparison helpers and naive reference implementations of the jobs."""
