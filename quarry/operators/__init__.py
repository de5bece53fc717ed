"""Reusable DataFrame operators, grouped by domain, and the size checks behind broadcasts."""

from quarry.operators import events, graph, ml, relational, sizing, text

__all__ = ["events", "graph", "ml", "relational", "sizing", "text"]
