"""Exceptions that callers are expected to handle."""


class OrderMartError(Exception):
    """Base class for errors raised by this library."""


class InvalidRequestError(OrderMartError, ValueError):
    """The job arguments are invalid. No data was modified."""


class SchemaMismatchError(OrderMartError):
    """An input is missing a declared column or has a column of the wrong type."""


class MissingDaysError(OrderMartError):
    """A backfill requested date partitions that are missing from the lake. Nothing was loaded."""


class IncompleteWriteError(OrderMartError):
    """A partition overwrite was interrupted. The job must be retried before any other write."""


class PartitionReplacedError(OrderMartError):
    """A lake partition was overwritten after a stream read it. No rows were written twice."""


class ScriptError(OrderMartError):
    """A statement in a SQL script failed. No tables were modified."""

    def __init__(self, statement_no: int, cause: Exception):
        super().__init__(f"statement {statement_no} failed: {cause}")
        self.statement_no = statement_no


class QualityGateError(OrderMartError):
    """The fact table failed a quality check that must pass before metrics are published."""

    def __init__(self, check_name: str, observed: int, detail: str = ""):
        super().__init__(
            f"quality check {check_name} failed: observed {observed}{detail}"
        )
        self.check_name = check_name
        self.observed = observed
