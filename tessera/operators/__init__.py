"""DataFrame-to-DataFrame operators shared by the domain jobs."""
