"""Exception types that callers can handle separately."""


class ReelgaugeError(Exception):
    """Base class for all reelgauge exceptions."""


class InvalidInputError(ReelgaugeError):
    """An input table has a missing column, an incorrect type or an invalid value."""


class NoBatchError(ReelgaugeError):
    """The media store has no batch folder."""


class EmptyBatchError(ReelgaugeError):
    """The batch folder to be scored contains no videos."""


class ScorerSetupError(ReelgaugeError):
    """The scorer is unusable, so the run fails fast instead of rejecting every video."""


class QuotaExceeded(ReelgaugeError):
    """Raised by a scorer when a call is throttled and can be retried."""
