"""Cosine similarity search and semantic deduplication.

- ``points`` converts rows to *points*. Two points are similar if they share a scope and their cosine
  similarity, in double precision, is strictly above the threshold.
- ``routing`` partitions the space into *cells*. A point is indexed in its assigned cells (as a *resident*)
  and probes every cell that may contain a similar point (as a *seeker*, or query point).
  ``boxes`` is the routing strategy for uniformly distributed points.
- ``grid`` shuffles points to their cells and splits oversized cells into *tiles* of bounded size.
- ``blocks`` builds the tiles of a large exact search from files to avoid replicating vectors per tile.
- ``tiles`` compares a tile's query points with its indexed points.
- ``search`` lists, matches or counts similar points, and ``selection`` greedily chooses which to keep, in order.
- ``stored`` persists points by cell, so that a later search reads only the cells it probes.
"""
