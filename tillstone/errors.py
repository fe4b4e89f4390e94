"""Exceptions that abort a job before it publishes any output."""


class IntegrityError(RuntimeError):
    """Raised when written data fails validation, such as a key violation or a checksum mismatch."""


class ConcurrentReleaseError(RuntimeError):
    """Raised when another run published to the same output directory while this one was in progress."""
