"""DataFrame transformations for enrichment, matching, validation and reporting."""
