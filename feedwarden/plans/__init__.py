"""Idempotent jobs that write tables. Each can be rerun, including after an interruption, without duplicating data."""
