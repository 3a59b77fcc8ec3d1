"""Exception types that callers can handle individually."""


class SpindlecastError(Exception):
    """Base class for all library-specific errors."""


class MissingColumnsError(SpindlecastError):
    """An input is missing columns declared in its schema."""


class TooManyRowsError(SpindlecastError):
    """A table expected to be small, such as the tag catalogue, exceeded its row limit."""


class EmptyExtractError(SpindlecastError):
    """An extraction returned no readings, so the stored table was left unchanged."""


class NoTrainingRowsError(SpindlecastError):
    """No series has enough history for training."""


class UnusableModelError(SpindlecastError):
    """The saved or supplied object cannot make predictions."""


class ConcurrentUpdateError(SpindlecastError):
    """Another writer committed to the same store first."""
