"""Tests for the tillmark library."""
