"""Exceptions that fail a job before it writes invalid data."""


class DeedlakeError(Exception):
    """Base class for all deedlake exceptions."""


class HeaderError(DeedlakeError):
    """Raised when required columns are missing or column names are duplicated."""


class EmptyDeliveryError(DeedlakeError):
    """Raised when a delivery contains no rows for any target department."""


class ConstraintError(DeedlakeError):
    """Raised when a batch has null or duplicate keys."""
