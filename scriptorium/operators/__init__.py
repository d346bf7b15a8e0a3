"""DataFrame-to-DataFrame steps of the load and its audits."""
