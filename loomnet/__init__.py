"""loomnet: neural-network data work on Spark DataFrames.

Ingest delimited text and decoded image files, encode and scale features, split and batch
samples, run vector and matrix operators over tables, train dense and convolutional
networks data-parallel, and return predictions, losses, accuracy, training history and
loss surfaces as ordinary tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value into Spark tasks, so executors
    need no installed copy of it (a session may be created elsewhere)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # pragma: no cover - pyspark is a hard dependency
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
