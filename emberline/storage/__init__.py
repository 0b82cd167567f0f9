"""Storage layer: scratch space, file formats, releases and incrementally loaded tables."""
