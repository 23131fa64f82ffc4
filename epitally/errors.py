"""Exceptions raised by epitally."""


class EpitallyError(Exception):
    """Base class for all epitally exceptions."""


class MissingColumnsError(EpitallyError):
    """The input is missing a required column."""


class NoInputError(EpitallyError):
    """The input directory contains no data to read."""


class UnusableFileError(EpitallyError):
    """A strict job met a file that is unreadable or whose types clash."""


class StorageError(EpitallyError):
    """A file could not be accessed in storage. This does not imply that the file is corrupt."""


class FetchError(EpitallyError):
    """A download failed."""


class PublishError(EpitallyError):
    """A load was not published, so readers still see the previous version."""


class TimeLimitError(EpitallyError):
    """A job was cancelled because it timed out."""
