"""DataFrame-to-DataFrame operators of the transaction quality job."""
