"""Tests for snapledger."""
