"""Tests for the training-data operators. All texts and vectors are synthetic."""
