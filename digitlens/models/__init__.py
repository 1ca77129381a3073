"""Jobs that fit models to digit counts.

Each job aggregates to counts first, so iterations never rescan the raw values.
"""
