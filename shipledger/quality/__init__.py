"""Data quality checks for order lines, and reconciliation of totals across datasets."""
