"""Registry of predefined jobs, keyed by function name, and parsing of their command-line parameters."""

import inspect
from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from marketloom.plans import (
    analyses,
    audits,
    collection,
    loading,
    modelling,
    panels,
    serving,
)

JOBS = {
    name: job
    for module in (collection, panels, loading, serving, analyses, modelling, audits)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
}
PARAMETER_PARSERS = {
    int: int,
    float: float,
    str: str,
    Decimal: Decimal,
    date: date.fromisoformat,
}


def settable_parameters(job_name: str) -> dict[str, type]:
    """Return the name and type of each optional job parameter that can be parsed from a string."""
    optional_params = list(inspect.signature(JOBS[job_name]).parameters.values())[2:]
    return {
        parameter.name: parameter.annotation
        for parameter in optional_params
        if parameter.annotation in PARAMETER_PARSERS
    }


def parse_job_arguments(
    job_name: str, raw_arguments: Mapping[str, str]
) -> dict[str, object]:
    """Parse strings into a job's keyword arguments. Raise ``ValueError`` for an unknown name or invalid value."""
    param_types = settable_parameters(job_name)
    arguments = {}
    for name, raw_value in raw_arguments.items():
        if name not in param_types:
            raise ValueError(
                f"{job_name} has no parameter {name!r}. It has: {', '.join(param_types) or 'none'}."
            )
        try:
            arguments[name] = PARAMETER_PARSERS[param_types[name]](raw_value)
        except (ValueError, ArithmeticError):
            raise ValueError(
                f"{name} = {raw_value!r} is not a valid {param_types[name].__name__}."
            ) from None
    return arguments
