"""villaledger: a Spark-native engine for captured real-estate listing pages.

It turns captured index and detail pages of a villa and land listing site into
typed listings, merges each run of listings into a history keyed by listing
code (first seen, last seen, original and latest prices, on-market status),
publishes versioned copies of that history, and reports on the market it
records.  Every job is a DataFrame plan; Python runs only inside the HTML
parsing step, one page at a time.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so UDFs work on
    executors where the package is not installed."""
    try:
        import sys

        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
