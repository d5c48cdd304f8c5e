"""wildedge: wildland-urban interface analysis as Spark DataFrame jobs.

From a table of land-cover observations and a table of polygon outlines, the
library classifies fuel and housing cover, finds the polygons where the two mix
(intermix), and uses a distributed spatial join to find housing within three
configurable distances of dense vegetation (interface), reporting each exposed
polygon's exposure class, surrounding fuel and compactness.

Modules:

- ``sources``: typed scans of the observation, outline and parameter tables.
- ``functions``: column expressions and the NumPy kernels (WKB codec,
  projections, planar predicates) that run inside Arrow-batched tasks.
- ``operators``: DataFrame-in, DataFrame-out analysis operators.
- ``plans``: whole jobs that read the tables from a folder, and the
  materialization of all products.
- ``streaming``: incremental refresh of stored products after new deliveries.
"""

__version__ = "0.1.0"
