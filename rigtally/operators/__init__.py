"""DataFrame-to-DataFrame transformations.

All operators assume skewed data, where one key may hold a third of the rows. They aggregate before
shuffling, and use the ``joins`` and ``ordering`` helpers for row-level joins and sorts.
"""
