"""Registry of built-in queries by name, used by the CLI."""

from inspect import getmembers, isfunction

from stockflow.queries import (
    adhoc,
    branches,
    deliveries,
    intake,
    models,
    quality,
    requests,
    sales,
    stock,
)

QUERIES = {
    name: function
    for module in (
        adhoc,
        branches,
        deliveries,
        intake,
        models,
        quality,
        requests,
        sales,
        stock,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
