"""Tests for the library. All hand-written test data is synthetic."""
