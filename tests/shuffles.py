"""Helpers for inspecting shuffles in a DataFrame's physical plan."""

import re
from contextlib import redirect_stdout
from io import StringIO


def get_plan_nodes(table):
    """Return the name and input columns of each physical plan node, children first."""
    with redirect_stdout(StringIO()) as plan:
        table.explain("formatted")
    nodes = re.findall(
        r"^\(\d+\) (\w+).*\n(?:Output.*\n)?Input \[\d+\]: (.*)",
        plan.getvalue(),
        re.MULTILINE,
    )
    return [(node, set(re.findall(r"(\w+)#", columns))) for node, columns in nodes]


def get_shuffles(table):
    return [columns for node, columns in get_plan_nodes(table) if node == "Exchange"]


def get_shuffled_columns(table):
    return set().union(*get_shuffles(table))
