"""Application errors raised by Fieldhouse jobs, as distinct from Spark's own errors."""


class FieldhouseError(Exception):
    """Base class for application errors. The CLI logs these without a stack trace."""


class ConfigurationError(FieldhouseError):
    """A required location or setting is missing or invalid."""


class SchemaMismatchError(FieldhouseError):
    """The target tables are missing columns required by the feeds."""


class RejectedInputError(FieldhouseError):
    """A strict load encountered unreadable documents or invalid rows."""


class MissingTableError(FieldhouseError, KeyError):
    """The requested table does not exist in the source."""

    __str__ = Exception.__str__


class CommitConflictError(FieldhouseError):
    """A concurrent writer committed to the same warehouse first."""


class UnfinishedCommitError(FieldhouseError):
    """A commit is recorded, but some directories are not in place. The next command finishes it."""


class VerificationError(FieldhouseError):
    """A copy of the data does not match its source."""
