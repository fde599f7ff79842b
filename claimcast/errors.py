"""Exception types that callers can handle individually."""


class SchemaError(ValueError):
    """A required input column is missing or has an incompatible type."""


class NoTrainingRowsError(ValueError):
    """No complete labelled claims are available for training."""


class UnseenLevelError(ValueError):
    """The input contains a categorical level that is not in the vocabulary."""


class ModelError(ValueError):
    """A model is missing, malformed or too large for the requested use."""


class ConvergenceError(ArithmeticError):
    """An iterative fit that requires convergence failed to converge."""
