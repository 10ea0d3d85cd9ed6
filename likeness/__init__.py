"""likeness: content-based recommendation over item catalogues, as Spark jobs.

The package turns raw catalogue tables (items, credits, landed web-API
responses, typed searches and session events) into a cleaned catalogue,
term-count vectors, a cosine nearest-neighbour index, fuzzy title
resolution, display cards and per-user watchlists.  Every operator is a
plain ``DataFrame -> DataFrame`` (or ``Column -> Column``) function so that
Catalyst plans the whole job; Python runs on executors only for the
fuzzy scorers and the blocked cosine kernel.

Layout:

* ``sources``   -- table readers with explicit schemas, CSV export/import,
                   payload decoding, versioned current-payload tables.
* ``functions`` -- column expressions (JSON name lists, tags, tokens,
                   labels, media links) and the per-batch Python kernels.
* ``operators`` -- catalogue building, numbering, vectors, similarity,
                   fuzzy joins, enrichment, cards and session operators.
* ``plans``     -- end-to-end jobs ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming watchlist and selection jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's own code inside the Python functions sent to executors,
# so executors need only PySpark, NumPy and pandas, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
