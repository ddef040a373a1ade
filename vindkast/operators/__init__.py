"""DataFrame-to-DataFrame building blocks: quality rules, buckets, spatial lookup,
vertical profiles, wind roses, statistics and gap detection."""
