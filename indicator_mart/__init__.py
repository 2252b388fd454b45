"""indicator_mart: a Spark pipeline for long-format indicator data.

Lands paged JSON extracts as versioned snapshots, loads and types them,
derives an area dimension, pivots measures into a wide table, checks data
quality and freshness, and answers reporting questions for every
(year, measure) slice at once -- all as DataFrame operators.
"""

__version__ = "0.1.0"
