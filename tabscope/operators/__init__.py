"""DataFrame-to-DataFrame operators: profiles, checks, distributions, reports."""
