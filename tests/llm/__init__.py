"""Tests for the text corpus preparation jobs. All texts, chat turns and benchmark items are synthetic."""
