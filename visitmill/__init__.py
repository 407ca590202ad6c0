"""E-commerce session analytics and revenue modelling on Apache Spark."""

__version__ = "0.1.0"
