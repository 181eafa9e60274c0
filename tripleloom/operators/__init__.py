"""DataFrame operators for parsing lines into triples and building nodes and relationships, plus
the skew-resistant joins, ordering and set comparisons used throughout the library."""
