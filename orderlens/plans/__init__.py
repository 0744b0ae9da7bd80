"""User-level plans: each composes operators into one analytic answer."""
