"""Dashboards, rankings and profiles over the bronze, silver and gold tables."""
