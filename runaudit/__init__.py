"""Audit data job runs with Spark: discover runs, measure their output and review their code."""

__version__ = "0.1.0"
