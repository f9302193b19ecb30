"""Tests for the loanmart library."""
