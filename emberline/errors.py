"""Exceptions that abort a job before it publishes any output."""


class DataQualityError(ValueError):
    """An input or result failed a required data quality check."""


class SourceUnavailableError(RuntimeError):
    """A remote source did not return a usable response."""


class ConcurrentWriteError(RuntimeError):
    """Another run published to the same folder first. Rerun the job to resolve the conflict."""


class ConvergenceError(RuntimeError):
    """A model fit failed to converge."""
