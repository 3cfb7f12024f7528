"""Composite plans: training sets, daily and multi-day jobs, and their runs over a tables root."""
