"""Licence families, their restriction levels, and SPDX licence expression evaluation."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Licence terms, from least to most restrictive. Unrecognised licences rank as the most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
    "unknown",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, PROPRIETARY, UNKNOWN = (
    range(len(TERMS))
)


class LicenseFamily(NamedTuple):
    terms: int
    identifiers: tuple[str, ...]
    phrases: tuple[str, ...]


# Maps each family label to its terms, SPDX identifier prefixes, and phrases from its names and standard notices.
FAMILIES = {
    "agpl": LicenseFamily(
        COPYLEFT, ("agpl",), ("affero general public license", "gnu agpl", "agplv3")
    ),
    "apache": LicenseFamily(
        PERMISSIVE,
        ("apache",),
        ("apache license", "apache licence", "apache org licenses"),
    ),
    "boost": LicenseFamily(PERMISSIVE, ("bsl-1.0",), ("boost software license",)),
    "bsd": LicenseFamily(
        PERMISSIVE,
        ("bsd", "0bsd"),
        ("bsd license", "redistribution and use in source and binary forms"),
    ),
    "cc-by": LicenseFamily(
        PERMISSIVE, ("cc-by",), ("cc by", "creative commons attribution")
    ),
    "cc-by-nc": LicenseFamily(
        RESTRICTED,
        ("cc-by-nc",),
        ("cc by nc", "creative commons attribution noncommercial"),
    ),
    "cc-by-nd": LicenseFamily(
        RESTRICTED,
        ("cc-by-nd",),
        ("cc by nd", "creative commons attribution noderivatives"),
    ),
    "cc-by-sa": LicenseFamily(
        COPYLEFT, ("cc-by-sa",), ("cc by sa", "creative commons attribution sharealike")
    ),
    "cc0": LicenseFamily(PUBLIC_DOMAIN, ("cc0",), ("cc0 1 0", "creative commons zero")),
    "epl": LicenseFamily(WEAK_COPYLEFT, ("epl",), ("eclipse public license",)),
    "gfdl": LicenseFamily(COPYLEFT, ("gfdl",), ("gnu free documentation license",)),
    "gpl": LicenseFamily(
        COPYLEFT, ("gpl",), ("gnu general public license", "gnu gpl", "gplv2", "gplv3")
    ),
    "isc": LicenseFamily(PERMISSIVE, ("isc",), ("isc license",)),
    "lgpl": LicenseFamily(
        WEAK_COPYLEFT,
        ("lgpl",),
        ("lesser general public license", "library general public license"),
    ),
    "mit": LicenseFamily(
        PERMISSIVE,
        ("mit",),
        ("mit license", "mit licence", "permission is hereby granted free of charge"),
    ),
    "mpl": LicenseFamily(WEAK_COPYLEFT, ("mpl",), ("mozilla public license",)),
    "rights-reserved": LicenseFamily(PROPRIETARY, (), ("all rights reserved",)),
    "unlicense": LicenseFamily(
        PUBLIC_DOMAIN, ("unlicense",), ("free and unencumbered software",)
    ),
    "zlib": LicenseFamily(PERMISSIVE, ("zlib",), ("zlib license",)),
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_LABELS = {
    prefix: label for label, family in FAMILIES.items() for prefix in family.identifiers
}


class LicenseExpression(NamedTuple):
    """A lower-cased, fully parenthesised expression with its family labels and least restrictive available terms."""

    text: str
    labels: frozenset[str]
    terms: int


def evaluate_expression(source: str) -> LicenseExpression | None:
    """Evaluate the SPDX expression at the start of ``source``, or return None if it is malformed.

    OR resolves to the less restrictive terms and AND to the more restrictive. WITH adds an exception to a
    single licence and downgrades copyleft to weak copyleft. WITH has the highest precedence, then AND, then OR.
    """
    operand_stack: list[LicenseExpression] = []
    try:
        for token in _to_postfix(source.lower()):
            if token not in _PRECEDENCE:
                operand_stack.append(_single_license(token))
            else:
                right, left = operand_stack.pop(), operand_stack.pop()
                operand_stack.append(_combine(token, left, right))
    except ValueError:
        return None
    return operand_stack.pop()


def _to_postfix(source: str) -> Iterator[str]:
    """Yield tokens in postfix order (shunting-yard), stopping at the first text that cannot extend the expression."""
    operator_stack = []
    expects_operand = True
    depth = 0
    position = 0
    while match := _TOKEN.match(source, position):
        token, position = match[1], match.end()
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand:
            yield token
            expects_operand = False
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                yield operator_stack.pop()
            if token == ")":
                operator_stack.pop()
                depth -= 1
            else:
                operator_stack.append(token)
                expects_operand = True
    if expects_operand or depth:
        raise ValueError("The expression is incomplete.")
    yield from reversed(operator_stack)


def _single_license(identifier: str) -> LicenseExpression:
    stem = identifier.removesuffix("+") + "-"
    prefix = max(
        (prefix for prefix in _LABELS if stem.startswith(f"{prefix}-")),
        key=len,
        default=None,
    )
    if prefix is None:
        return LicenseExpression(identifier, frozenset(), UNKNOWN)
    return LicenseExpression(
        identifier, frozenset([_LABELS[prefix]]), FAMILIES[_LABELS[prefix]].terms
    )


def _combine(
    operator: str, left: LicenseExpression, right: LicenseExpression
) -> LicenseExpression:
    text = f"({left.text} {operator} {right.text})"
    if operator != "with":
        resolve_terms = min if operator == "or" else max
        return LicenseExpression(
            text, left.labels | right.labels, resolve_terms(left.terms, right.terms)
        )
    if "(" in left.text + right.text:
        raise ValueError("WITH joins one licence and one exception.")
    return LicenseExpression(
        text, left.labels, WEAK_COPYLEFT if left.terms == COPYLEFT else left.terms
    )
