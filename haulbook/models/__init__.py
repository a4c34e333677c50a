"""Small statistical models trained on the ledger and the daily table."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge within tolerance and produces no result."""
