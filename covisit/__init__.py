"""covisit: item-to-item recommendation and supporting text/table jobs on Spark.

The package is organised the way a Spark job is built:

* ``functions``  - column expressions (tokenizers, id checks, time parsing).
* ``sources``    - readers and writers for the raw inputs and stored outputs.
* ``operators``  - DataFrame -> DataFrame building blocks (similarity, sessions,
  baskets, text, small tables, sketches).
* ``plans``      - whole jobs over a folder of input tables, with stored
  stages, restart and documented outputs.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
