"""Helpers for SQL expressions."""

from __future__ import annotations


def bound(value: str, name: str, body: str) -> str:
    """SQL for ``body`` in which ``name`` stands for ``value``, worked out once per row.

    A column that is used inside a lambda may be replaced by its expression when plans are
    simplified, and would then be worked out for every element.
    """
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"
