"""Custom exceptions raised by the library."""


class DataError(ValueError):
    """Raised when the data is unsuitable for the requested job, e.g. a class has too few samples."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge."""
