"""Tests for the corpus operators. All texts and vectors generated here are synthetic."""
