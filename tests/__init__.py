"""Tests for the fieldseries library."""
