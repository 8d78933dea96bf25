"""Selectors over element tables, written as Column expressions.

A selector is a predicate ``element -> Column[boolean]``; combinators build
CSS-like tests (tag, class token, attribute, descendant-of) without any
Python at run time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Pred = Callable[[Column], Column]


def has_class(*names: str) -> Pred:
    """Element whose class tokens include every given name."""

    def pred(e: Column) -> Column:
        cond = F.lit(True)
        for n in names:
            cond = cond & F.array_contains(e["classes"], n)
        return F.coalesce(cond, F.lit(False))

    return pred


def tag_is(tag: str, *classes: str) -> Pred:
    """``tag.class1.class2``."""
    cls = has_class(*classes)
    return lambda e: (e["tag"] == tag) & cls(e)


def attr(e: Column, name: str) -> Column:
    """Attribute value, NULL when absent."""
    return F.try_element_at(e["attrs"], F.lit(name))


def has_attr(name: str) -> Pred:
    return lambda e: attr(e, name).isNotNull()


def attr_equals(name: str, value: str) -> Pred:
    return lambda e: F.coalesce(attr(e, name) == value, F.lit(False))


def href_contains(fragment: str, tag: str = "a") -> Pred:
    return lambda e: (e["tag"] == tag) & F.coalesce(attr(e, "href").contains(fragment), F.lit(False))


def href_starts(prefix: str, tag: str = "a") -> Pred:
    return lambda e: (e["tag"] == tag) & F.coalesce(attr(e, "href").startswith(prefix), F.lit(False))


def any_of(*preds: Pred) -> Pred:
    def pred(e: Column) -> Column:
        cond = F.lit(False)
        for p in preds:
            cond = cond | p(e)
        return cond

    return pred


def within(elements: Column, ancestor: Pred, pred: Pred) -> Pred:
    """``ancestor pred``: matches ``pred`` and has an ancestor matching ``ancestor``."""

    def inner(e: Column) -> Column:
        return pred(e) & F.exists(
            elements, lambda a: ancestor(a) & F.array_contains(e["path"], a["id"])
        )

    return inner


def first(elements: Column, pred: Pred) -> Column:
    """First element in document order that matches, NULL if none."""
    return F.try_element_at(F.filter(elements, pred), F.lit(1))


def all_of(elements: Column, pred: Pred) -> Column:
    return F.filter(elements, pred)


def texts(elements: Column, pred: Pred) -> Column:
    """Texts of every matching element, in document order."""
    return F.transform(F.filter(elements, pred), lambda e: e["text"])


def first_match(elements: Column, *preds: Pred) -> Column:
    """First element of the first selector that matches anything (ordered fallback)."""
    return F.coalesce(*[first(elements, p) for p in preds])
