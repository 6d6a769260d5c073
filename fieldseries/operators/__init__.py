"""Domain-independent DataFrame operators for daily series, rasters, graphs and lineage."""
