"""Tests for countyloom."""
