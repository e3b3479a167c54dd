"""Skew-resistant joins, running sums and percentiles that stay distributed when one key holds most of the rows."""
