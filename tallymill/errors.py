"""Exceptions raised directly by jobs, as opposed to those propagated from Spark tasks."""


class InvalidInputError(ValueError):
    """The input violates a validation rule enforced by the job."""


class ConcurrentChangeError(RuntimeError):
    """A concurrent writer modified the data that this job's result was based on. Retry the job."""


class VerificationError(RuntimeError):
    """The rewritten rows do not match the original rows, so nothing was replaced."""


class UnsupportedFileSystemError(ValueError):
    """The URI refers to a file system that Spark tasks cannot access."""
