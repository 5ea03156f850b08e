"""Partial evaluation of a SQL condition when only some of its columns are known."""

from collections.abc import Callable, Iterator, Sequence
from operator import and_, invert, or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

_LOGICAL_OPERATORS = {"And": and_, "Or": or_, "Not": invert}


class Condition:
    """A SQL condition parsed by Spark and split into leaf predicates at AND, OR and NOT.

    A predicate is known if it references only ``known`` columns.
    """

    def __init__(self, spark: SparkSession, text: str, known: Sequence[str]):
        self._text = text
        self._root = (
            spark._jsparkSession.sessionState().sqlParser().parseExpression(text)
        )
        names = {name.lower() for name in known}
        self._known = [
            leaf.sql()
            for leaf in _iter_leaf_predicates(self._root)
            if set() < _get_referenced_columns(leaf) <= names
        ]

    def known_parts(self) -> list[Column]:
        return [
            expr(predicate).alias(f"part{index}")
            for index, predicate in enumerate(self._known)
        ]

    def may_hold(self) -> Column:
        """Return a column that is false if the known predicates rule out the condition regardless of the others."""
        partial_result = _rebuild_condition(
            self._root,
            lambda sql: expr(sql if sql in self._known else "CAST(NULL AS boolean)"),
        )
        return coalesce(partial_result, lit(True))

    def given(self, values: Sequence[bool | None]) -> Column:
        """Return the condition with ``values`` substituted for its :meth:`known_parts`."""
        if not self._known:
            return expr(self._text)
        bindings = dict(zip(self._known, values, strict=True))
        return _rebuild_condition(
            self._root,
            lambda sql: (
                lit(bindings[sql]).cast("boolean") if sql in bindings else expr(sql)
            ),
        )


def _get_children(node) -> list:
    children = node.children()
    return [children.apply(index) for index in range(children.size())]


def _iter_leaf_predicates(node) -> Iterator:
    if node.nodeName() not in _LOGICAL_OPERATORS:
        yield node
        return
    for child in _get_children(node):
        yield from _iter_leaf_predicates(child)


def _get_referenced_columns(node) -> set[str]:
    if node.nodeName() == "UnresolvedAttribute":
        return {node.name().lower()}
    return set().union(*map(_get_referenced_columns, _get_children(node)))


def _rebuild_condition(node, convert_leaf: Callable[[str], Column]) -> Column:
    if logical_op := _LOGICAL_OPERATORS.get(node.nodeName()):
        return logical_op(
            *(_rebuild_condition(child, convert_leaf) for child in _get_children(node))
        )
    return convert_leaf(node.sql())
