"""Tests for the wattledger library."""
