"""Test suite for velocensus."""
