"""Job catalog: discovers the library's jobs, their descriptions and their reference SQL."""

import importlib
import inspect
import pkgutil
import re
import textwrap
from collections.abc import Callable, Iterable
from itertools import groupby
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def parameters(job: Job) -> dict[str, object]:
    """Return the job's parameters after `spark` and `data_dir`, mapped to their defaults."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }


def describe(job: Job, in_full: bool = False) -> str:
    """Format the job's name and parameters, followed by its summary line or, if `in_full`, its full docstring."""
    description = inspect.getdoc(job) if in_full else _get_docstring_summary(job)
    return f"{' '.join([job.__name__, *_format_parameters(job)])}\n{textwrap.indent(description, '    ')}"


def render_markdown_index(job_functions: Iterable[Job]) -> str:
    """Render a Markdown index with one table of jobs per package."""
    lines = [
        "# Jobs",
        "",
        "`python -m tallyhouse describe JOB` gives a job's rules in full.",
    ]
    for package, package_jobs in groupby(
        job_functions, lambda job: inspect.getmodule(job).__package__
    ):
        lines += [
            "",
            f"## {package}",
            "",
            _get_docstring_summary(importlib.import_module(package)),
            "",
        ]
        lines += ["| Job | Purpose | Parameters and defaults |", "|---|---|---|"]
        for job in package_jobs:
            formatted_params = ", ".join(
                f"`{assignment}`" for assignment in _format_parameters(job)
            )
            lines.append(
                f"| `{job.__name__}` | {_get_docstring_summary(job)} | {formatted_params} |"
            )
    return "\n".join(lines)


def plain_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job's default parameters, or None if it has no SQL equivalent.

    The query is read from `sql/<job>.sql` next to the job's module and favours clear correctness over speed.
    A `{{name}}` placeholder expands to another reference query as a subquery.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _format_parameters(job: Job) -> list[str]:
    def format_value(value: object) -> object:
        return (
            ",".join(map(str, value))
            if isinstance(value, tuple)
            else "" if value is None else value
        )

    return [f"{name}={format_value(value)}" for name, value in parameters(job).items()]


def _expand_sql_template(path: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        (subquery_path,) = Path(__file__).parent.rglob(f"{placeholder[1]}.sql")
        return f"(\n{_expand_sql_template(subquery_path)})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8"))
