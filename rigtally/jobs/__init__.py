"""Job entry points that read an input directory, write their results and report on them.

Jobs share one output directory, where downstream jobs read the datasets written by upstream jobs.
"""
