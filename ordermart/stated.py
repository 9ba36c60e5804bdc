"""Reference SQL that defines the expected result of each named query.

The SQL is stored next to its query in `sql/NAME.sql` and uses the shared definitions in
`order_terms.sql`. It targets DuckDB and favours clarity over speed. Tests validate each query
against it.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).with_name("order_terms.sql")
# Expansion of the `mean_cents(x)` macro. DuckDB's mean is a double, which cannot round exactly.
_MEAN_CENTS = (
    r"(sign(sum(\1)) * ((abs(sum(\1) * 200)::HUGEINT + count(\1)) // nullif(2 * count(\1), 0)))"
    r"::DECIMAL(30, 0) * 0.01"
)


def get_expected_sql(query: Callable) -> str | None:
    """Return a query's reference SQL as one self-contained statement, or None if it has none.

    The statement reads from views named after the tables.
    """
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not path.exists():
        return None
    sql = f"{_SHARED_SQL_PATH.read_text()}SELECT * FROM (\n{path.read_text()})"
    return re.sub(r"mean_cents\(([\w.]+)\)", _MEAN_CENTS, sql)
