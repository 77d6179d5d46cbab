"""Inspect ad-hoc queries with Spark's SQL parser and rewrite them for file-backed fleets."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

# Logical plan nodes for a SELECT list and for the other clauses of a single query block.
_SELECT_NODES = {"Project", "Aggregate"}
_CLAUSE_NODES = {
    *(
        "UnresolvedRelation",
        "SubqueryAlias",
        "Join",
        "Filter",
        "UnresolvedHaving",
        "Distinct",
    ),
    *("WithWindowDefinition", "Sort", "Offset", "LocalLimit", "GlobalLimit"),
}
_STRING_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)


def is_single_select(spark: SparkSession, sql: str) -> bool:
    """Return whether a query is one SELECT over tables, without subqueries or set operations."""
    plan = _parse_query(spark, sql)
    nodes = re.findall(r"^[ :+\-']*(\w+)", plan.treeString(), re.MULTILINE)
    non_clause_nodes = [node for node in nodes if node not in _CLAUSE_NODES]
    has_subquery = not plan.subqueriesAll().isEmpty()
    has_one_select = len(non_clause_nodes) == 1 and non_clause_nodes[0] in _SELECT_NODES
    return has_one_select and "UnresolvedRelation" in nodes and not has_subquery


def find_qualified_tables(spark: SparkSession, sql: str) -> set[tuple[str, str]]:
    """Return a ``(database, table)`` pair for each qualified table that a query reads."""
    plan_tree = _parse_query(spark, sql).treeString()
    return set(re.findall(r"UnresolvedRelation \[([^\]]+), ([^\],]+)\]", plan_tree))


def strip_database_qualifier(sql: str, database: str, tables: Iterable[str]) -> str:
    """Remove the database qualifier from references to the given tables and their columns."""
    table_pattern = "|".join(map(re.escape, tables))
    qualifier_pattern = (
        rf"(?<![\w.`])`?{re.escape(database)}`?\s*\.\s*(?=`?(?:{table_pattern})\b)"
    )
    return re.sub(
        f"({_STRING_OR_COMMENT_PATTERN})|{qualifier_pattern}",
        lambda match: match[1] or "",
        sql,
        flags=re.S,
    )


def find_referenced_tables(table_names: Iterable[str], sql: str) -> list[str]:
    """Return the tables that a query may reference, so callers can skip loading the rest."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    return [name for name in table_names if name.lower() in tokens]


def build_sql_template(sql: str, views: Mapping[str, str]) -> str:
    """Build a ``SparkSession.sql`` template that binds table names to ``views`` using CTEs."""
    body = "SELECT * FROM (" + sql.replace("{", "{{").replace("}", "}}") + "\n)"
    ctes = [
        f"`{name}` AS ({view.format(table=f'{{{name}}}')})"
        for name, view in views.items()
    ]
    return f"WITH {', '.join(ctes)} {body}" if ctes else body


def _parse_query(spark: SparkSession, sql: str):
    return spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
