"""Reusable DataFrame operators: cleaning, upsert replay, ranking and storage."""
