"""DataFrame transformations.

- Fact table and queries: `fact`, `search`, `search_log`, `paging`, `summaries`,
  `rollups`, `sketches`.
- Source data: `staging`, `quality`, `changes`, `planning`, `runs`, `sql_rules`.
- Geospatial: `footprints`, `grids`, `outlines`, `reflectors`.
- Product generation: `products`, `processing`, `downlinks`.
- Shared utilities that handle data skew: `joins`, `ordered`, `components`.
"""
