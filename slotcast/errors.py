"""User-facing exceptions."""


class SlotcastError(Exception):
    """Base class for all slotcast exceptions."""


class MissingInputError(SlotcastError):
    """A required input table has not been written yet."""


class MissingColumnError(SlotcastError):
    """An input is missing a required column."""


class ConfigurationError(SlotcastError):
    """A setting, search space or model parameter is invalid or unsupported."""


class DataCheckError(SlotcastError):
    """A data quality check that downstream stages depend on has failed."""
