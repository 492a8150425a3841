"""DataFrame-to-DataFrame operators of the marketplace's data work."""
