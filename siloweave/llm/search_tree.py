"""An AVL tree with the insert and pop-ceiling operations needed for best-fit bin packing."""

from collections.abc import Iterator
from typing import NamedTuple


class _Node(NamedTuple):
    key: tuple
    left: "_Node | None"
    right: "_Node | None"
    height: int


class SearchTree:
    """A sorted collection of tuples with O(log n) insertion and removal."""

    def __init__(self):
        self._root = None

    def __iter__(self) -> Iterator[tuple]:
        return _iter_in_order(self._root)

    @property
    def height(self) -> int:
        """The height of the tree, which bounds the number of keys compared per operation."""
        return _height(self._root)

    def add(self, key: tuple) -> None:
        """Insert a key."""
        self._root = _insert(self._root, key)

    def take_at_least(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key >= ``lower_bound``, or ``None`` if there is none."""
        key, self._root = _pop_ceiling(self._root, lower_bound)
        return key


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(key: tuple, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(key: tuple, left: _Node | None, right: _Node | None) -> _Node:
    """Build a balanced node from subtrees whose heights differ by at most two."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(left.key, outer, _make_node(key, inner, right))
        return _make_node(
            inner.key,
            _make_node(left.key, outer, inner.left),
            _make_node(key, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        outer, inner = right.right, right.left
        if _height(outer) >= _height(inner):
            return _make_node(right.key, _make_node(key, left, inner), outer)
        return _make_node(
            inner.key,
            _make_node(key, left, inner.left),
            _make_node(right.key, inner.right, outer),
        )
    return _make_node(key, left, right)


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _make_node(key, None, None)
    if key < node.key:
        return _rebalance(node.key, _insert(node.left, key), node.right)
    return _rebalance(node.key, node.left, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, lower_bound: tuple
) -> tuple[tuple | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        key, right = _pop_ceiling(node.right, lower_bound)
        return key, node if key is None else _rebalance(node.key, node.left, right)
    key, left = _pop_ceiling(node.left, lower_bound)
    if key is not None:
        return key, _rebalance(node.key, left, node.right)
    successor, right = _pop_ceiling(node.right, lower_bound)
    return node.key, left if successor is None else _rebalance(successor, left, right)


def _iter_in_order(node: _Node | None) -> Iterator[tuple]:
    if node:
        yield from _iter_in_order(node.left)
        yield node.key
        yield from _iter_in_order(node.right)
