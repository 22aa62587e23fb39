"""Row filters, zone lookups, aggregates and orderings shared by the analyses."""
