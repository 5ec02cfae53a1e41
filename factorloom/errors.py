"""Exception types that callers can handle separately. Invalid arguments raise a plain ``ValueError``."""


class DataError(ValueError):
    """Base class for errors caused by invalid data rather than invalid arguments."""


class SchemaError(DataError):
    """An input is missing a required column or already has one that a transformation would add."""


class MasterValidationError(DataError):
    """A security master failed validation. Its audit record has already been written."""


class BarValidationError(DataError):
    """A symbol's bars failed validation in a run configured to fail on rejections."""


class SnapshotError(DataError):
    """A snapshot's manifest is unreadable or inconsistent with its bars."""


class EmptyDatasetError(DataError):
    """No rows remain to scale or export."""
