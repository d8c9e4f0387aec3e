"""Change data capture, a medallion data lake and order analytics for an online grocer in PySpark."""

__version__ = "0.1.0"
