"""Errors that a caller is expected to handle."""


class SheetError(ValueError):
    """A sheet failed validation. ``rule`` is the first failed rule and ``field`` is the column."""

    def __init__(self, message: str, rule: str, field: str | None = None):
        super().__init__(message)
        self.rule = rule
        self.field = field


class LoadRefused(SheetError):
    """The entire load was rejected. The previously published study remains current."""


class NotConverged(RuntimeError):
    """A fit reached its iteration limit. Unconverged estimates are never returned."""


class PublicationConflict(RuntimeError):
    """A concurrent writer published first, so this write was not committed. Safe to retry."""


class StoreNotLoaded(FileNotFoundError):
    """No complete study exists at the given location."""


class StoreDamaged(StoreNotLoaded):
    """A version's data files no longer match the files that were published."""


class VersionExpired(StoreNotLoaded):
    """A previously published version is no longer retained."""
