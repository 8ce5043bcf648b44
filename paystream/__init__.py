"""paystream: Spark jobs for a payment and transfer event platform.

Each job is a plain ``DataFrame -> DataFrame`` function.  ``sources`` reads the
raw tables and topic captures, ``functions`` holds column expressions shared by
many jobs, ``operators`` holds the batch jobs, ``streaming`` runs the
continuous versions, and ``plans`` wires sources to operators for a folder of
input tables.
"""

__all__ = ["session"]


def _ship_by_value() -> None:
    """Python functions that run on executors (grouped pandas functions,
    stateful stream functions) are serialised together with the code of this
    package, so executors need no separate installation of it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
