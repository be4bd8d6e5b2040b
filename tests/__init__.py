"""Test suite for wharfline."""
