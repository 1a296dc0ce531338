"""Exceptions for job failures that require operator action."""


class MealmillError(Exception):
    """Base class for all expected job failures."""


class SchemaError(MealmillError, ValueError):
    """An input or a stored table does not have the columns that a job requires."""


class MissingBatchError(MealmillError, FileNotFoundError):
    """A zone is empty or does not contain the requested batch."""


class LoadVerificationError(MealmillError):
    """The table's row count after a load does not match the expected count."""


class StageOrderError(MealmillError):
    """A stage was started for a batch whose previous stage has not succeeded."""


class NoSharedFolderError(MealmillError):
    """The cluster has no shared directory configured for intermediate results."""


class TableNameError(MealmillError):
    """A table name is not in the catalog or refers to a different table."""


class TokenKeyError(MealmillError):
    """A job would mix phone tokens generated with different keys."""


class StreamOrderError(MealmillError):
    """A stream did not deliver its rows in the order or grouping that the job requires."""
