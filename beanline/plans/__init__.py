"""The facility jobs. Each public job takes ``(spark, base_dir, **parameters)``, reads the tables it
needs from ``base_dir`` and returns a DataFrame; the pure ``build_*`` functions beside them take
DataFrames so they can run on any source.

Many jobs have a reference statement in DuckDB SQL (a ``.sql`` file named after the job, next to
its module) that states the same result over the same Parquet tables. The test suite runs both and
compares them; :func:`reference_sql` fills in the job's parameters.
"""

from __future__ import annotations

import inspect
from importlib import resources
from string import Template
from typing import Callable


def reference_sql(name: str, **params) -> str:
    """Text of ``<name>.sql`` with ``${param}`` placeholders filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    filled = Template(text).safe_substitute({k: str(v) for k, v in params.items()})
    if "${" in filled:
        raise KeyError(f"{name}.sql needs parameters that were not given")
    return filled


def reference_sql_for(job: Callable, **overrides) -> str:
    """Reference SQL of ``job`` with its default parameters (plus ``overrides``)."""
    params = {
        name: p.default for name, p in inspect.signature(job).parameters.items()
        if p.default is not inspect.Parameter.empty
    }
    params.update(overrides)
    return reference_sql(job.__name__, **params)
