"""Retail analytics on Spark: raw sales, catalog, customer and competitor-price
feeds turned into cleaned tables, marts, dashboards, reports and quality checks.

Defects are flagged and measured, never silently dropped: the only rows a
cleaning job removes are repeated keys, and every mart reconciles its revenue
with the cleaned sales to the cent.
"""

__version__ = "0.1.0"
