"""DataFrame -> DataFrame operators of the lake: extraction, refinement, star schema, reports."""
