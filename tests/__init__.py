"""Tests for the siteroster library."""
