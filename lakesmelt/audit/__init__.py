"""Run history, error logging and the audit reports built on them."""
