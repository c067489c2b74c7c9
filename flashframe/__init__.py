"""flashframe: Spark jobs for timestamped geospatial events such as satellite lightning flashes.

The package turns hourly sensor granules into latitude, longitude and energy series, loads
them into Parquet tables in batch and with Structured Streaming, profiles and deduplicates
them, and finds spatial clusters with k-means, scored by silhouette and elbow curves.

Every public function takes and returns Spark DataFrames (or a path and a session).
Importing the package starts no session and reads no environment variable.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Functions of this package used inside Spark tasks are pickled with their code.

    Executors then need no copy of the package installed; where one is installed this
    changes nothing.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
