"""Non-retryable job errors. Each error message explains what to fix."""


class JobRefused(ValueError):
    """The job aborted deliberately; retrying without changes will fail again."""


class InvalidParameterError(JobRefused):
    """A parameter is out of range or incompatible with other parameters."""


class MissingInputError(JobRefused):
    """A folder, table or run that the job needs does not exist."""


class SchemaMismatchError(JobRefused):
    """A declared column is missing from a table or has a different data type."""


class RunConflictError(JobRefused):
    """The workspace state was created with different settings and cannot be resumed with the current ones."""
