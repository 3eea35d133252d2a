"""Tests for the changeloom library."""
