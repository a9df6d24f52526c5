"""Debt collection: cases, their status log and claim amounts."""
