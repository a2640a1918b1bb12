"""DataFrame-to-DataFrame operators. They compose with ``DataFrame.transform`` and take no storage paths."""
