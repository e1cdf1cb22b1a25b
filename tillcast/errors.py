"""Errors that abort a job. A missing input or model raises the built-in ``FileNotFoundError``."""


class InputError(ValueError):
    """Raised when an input is unusable, for example because it is empty or missing a column."""


class IntegrityError(ValueError):
    """Raised when an integrity check fails. The result is unreliable and is not published."""


class LeakageError(ValueError):
    """Raised when a feature column is only available after the forecast day has ended."""


class NoTrainingDaysError(InputError):
    """Raised when no training day has a non-null order count, so there is no model to save."""
