"""Health metrics, history and alerts for mailing-list servers, computed with Spark."""

__version__ = "0.1.0"
