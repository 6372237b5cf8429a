"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """The input cannot be processed. Raised before a job writes any of its outputs."""


class InvalidTemplateError(InputError):
    """No valid listing template is available for new products."""


class JobsFailedError(RuntimeError):
    """One or more jobs in a multi-job run failed. The successful jobs are still committed."""
