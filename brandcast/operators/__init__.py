"""DataFrame-to-DataFrame operators for the sales and podcast jobs."""
