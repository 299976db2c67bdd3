"""DataFrame-to-DataFrame operators: keys, filters, cells, ordering, version resolution."""
