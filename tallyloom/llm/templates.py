"""A small, sandboxed template language for conversations, compiled to Python closures.

    {% for message in messages %}<turn {{ message.role | escape }}>
    {% if message.role == "assistant" %}{% generation %}{{ message.text | escape }}{% endgeneration %}
    {% else %}{{ message.text | escape }}{% endif %}</turn>
    {% endfor %}

``{{ value }}`` writes a value, ``{% for %}``, ``{% if %}``/``elif``/``else``
and ``{% set %}`` work as expected, and ``{% generation %}`` marks what a model
learns to write.  Values are names, fields, strings, numbers, ``+``, ``==``,
``!=``, ``and``, ``or``, ``not``, brackets and filters.  There are no calls, no
indexing and no attributes: fields are looked up in dictionaries only, so a
template reaches nothing but the values it is given.  A line break right after
a ``{% %}`` tag is dropped.

Compilation parses the text to a syntax tree, folds constant parts of it, and
turns each remaining node into a closure that yields (text, generated) pieces.
Rendering is lazy: ``for`` reads its items one by one, so that a conversation
of any length passes through without being held in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

Piece = tuple[str, bool]
Scope = dict[str, Any]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}\n?|\{#.*?#\}", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[|.()+]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template text is not valid."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Field(NamedTuple):
    of: Any
    name: str


class Operation(NamedTuple):
    symbol: str
    operands: tuple


class Filter(NamedTuple):
    name: str
    of: Any


class Output(NamedTuple):
    value: Any


class For(NamedTuple):
    name: str
    items: Any
    body: tuple


class If(NamedTuple):
    condition: Any
    then: tuple
    otherwise: tuple


class Set(NamedTuple):
    name: str
    value: Any


class Generation(NamedTuple):
    body: tuple


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else as_text(a) + as_text(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}
FILTERS: dict[str, Callable[[Any], Any]] = {
    "trim": lambda value: as_text(value).strip(),
    "upper": lambda value: as_text(value).upper(),
    "lower": lambda value: as_text(value).lower(),
}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, text: str) -> None:
        self.tokens, at, text = [], 0, text.rstrip()
        while at < len(text):
            found = _TOKEN.match(text, at)
            if not found:
                raise TemplateError(f"cannot read {text[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens):
            kind, text = self.tokens[self.at]
            if kind != 1 and text in wanted:
                self.at += 1
                return text
        return None

    def name(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == 3:
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError("a name is missing")

    def whole(self) -> Any:
        tree = self.chain(("or",), lambda: self.chain(("and",), self.negation))
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return tree

    def chain(self, symbols: tuple[str, ...], operand: Callable[[], Any]) -> Any:
        tree = operand()
        while symbol := self.take(*symbols):
            tree = Operation(symbol, (tree, operand()))
        return tree

    def negation(self) -> Any:
        if self.take("not"):
            return Operation("not", (self.negation(),))
        return self.chain(("==", "!="), lambda: self.chain(("+",), self.value))

    def value(self) -> Any:
        if self.take("("):
            tree = self.chain(("or",), lambda: self.chain(("and",), self.negation))
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
        elif self.at < len(self.tokens):
            kind, text = self.tokens[self.at]
            self.at += 1
            if kind == 1:
                tree = Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
            elif kind == 2:
                tree = Constant(int(text))
            elif kind == 3:
                tree = Constant(text == "true") if text in ("true", "false") else Name(text)
            else:
                raise TemplateError(f"unexpected {text!r}")
        else:
            raise TemplateError("a value is missing")
        while symbol := self.take(".", "|"):
            tree = Field(tree, self.name()) if symbol == "." else Filter(self.name(), tree)
        return tree


def parse(template: str) -> tuple:
    """The template's syntax tree: a tuple of nodes."""
    parts: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(template):
        parts.append(("text", template[at:tag.start()]))
        if tag.lastindex:
            parts.append(("value" if tag.lastindex == 1 else "tag", tag[tag.lastindex].strip()))
        at = tag.end()
    parts.append(("text", template[at:]))
    stream = iter(parts)

    def block(*ends: str) -> tuple[tuple, str]:
        nodes: list = []
        for kind, text in stream:
            if kind == "text":
                if text:
                    nodes.append(Output(Constant(text)))
                continue
            if kind == "value":
                nodes.append(Output(_Expression(text).whole()))
                continue
            word, _, rest = text.partition(" ")
            if word in ends:
                return tuple(nodes), text
            if word == "for":
                name, separator, items = rest.partition(" in ")
                if not separator or not name.strip().isidentifier():
                    raise TemplateError(f"cannot read {text!r}")
                nodes.append(For(name.strip(), _Expression(items).whole(), block("endfor")[0]))
            elif word == "if":
                nodes.append(condition(rest))
            elif word == "set":
                name, separator, value = rest.partition("=")
                if not separator or not name.strip().isidentifier():
                    raise TemplateError(f"cannot read {text!r}")
                nodes.append(Set(name.strip(), _Expression(value).whole()))
            elif word == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unknown tag {text!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes), ""

    def condition(test: str) -> If:
        then, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return If(_Expression(test).whole(), then, (condition(end[4:]),))
        return If(_Expression(test).whole(), then, block("endif")[0] if end == "else" else ())

    return block()[0]


def fold(node: Any, filters: Mapping[str, Callable]) -> Any:
    """The same tree with its constant parts worked out and neighbouring texts joined."""
    if isinstance(node, tuple) and type(node) is tuple:
        folded: list = []
        for child in node:
            child = fold(child, filters)
            if isinstance(child, If) and isinstance(child.condition, Constant):
                folded.extend(child.then if child.condition.value else child.otherwise)
            else:
                folded.append(child)
        joined: list = []
        for child in folded:
            if all(isinstance(x, Output) and isinstance(x.value, Constant) for x in (child, *joined[-1:])) and joined:
                child = Output(Constant(as_text(joined.pop().value.value) + as_text(child.value.value)))
            joined.append(child)
        return tuple(joined)
    if isinstance(node, Operation):
        operands = tuple(fold(x, filters) for x in node.operands)
        if all(isinstance(x, Constant) for x in operands):
            return Constant(OPERATIONS[node.symbol](*[x.value for x in operands]))
        return Operation(node.symbol, operands)
    if isinstance(node, Filter):
        if node.name not in filters:
            raise TemplateError(f"unknown filter {node.name!r}")
        of = fold(node.of, filters)
        return Constant(filters[node.name](of.value)) if isinstance(of, Constant) else Filter(node.name, of)
    if isinstance(node, (Field, Output, For, If, Set, Generation)):
        return type(node)(*[x if isinstance(x, str) else fold(x, filters) for x in node])
    return node


def _value(node: Any, filters: Mapping[str, Callable]) -> Callable[[Scope], Any]:
    """A closure that works out an expression."""
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    if isinstance(node, Field):
        of, name = _value(node.of, filters), node.name

        def field(scope: Scope) -> Any:
            record = of(scope)
            return record.get(name) if isinstance(record, dict) else None

        return field
    if isinstance(node, Filter):
        of, function = _value(node.of, filters), filters[node.name]
        return lambda scope: function(of(scope))
    operands = [_value(x, filters) for x in node.operands]
    if node.symbol == "and":
        return lambda scope: operands[0](scope) and operands[1](scope)
    if node.symbol == "or":
        return lambda scope: operands[0](scope) or operands[1](scope)
    function = OPERATIONS[node.symbol]
    return lambda scope: function(*[x(scope) for x in operands])


def _writer(nodes: tuple, filters: Mapping[str, Callable], generated: bool) -> Callable[[Scope], Iterator[Piece]]:
    """A closure that yields the pieces a block writes."""
    steps = [_step(node, filters, generated) for node in nodes]

    def write(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return write


def _step(node: Any, filters: Mapping[str, Callable], generated: bool) -> Callable[[Scope], Iterable[Piece]]:
    if isinstance(node, Output):
        if isinstance(node.value, Constant):
            pieces = ((as_text(node.value.value), generated),)
            return lambda scope: pieces
        value = _value(node.value, filters)
        return lambda scope: ((as_text(value(scope)), generated),)
    if isinstance(node, Generation):
        return _writer(node.body, filters, True)
    if isinstance(node, Set):
        value = _value(node.value, filters)

        def assign(scope: Scope) -> Iterable[Piece]:
            scope[node.name] = value(scope)
            return ()

        return assign
    if isinstance(node, If):
        condition = _value(node.condition, filters)
        then, otherwise = (_writer(x, filters, generated) for x in (node.then, node.otherwise))
        return lambda scope: then(scope) if condition(scope) else otherwise(scope)
    items, body = _value(node.items, filters), _writer(node.body, filters, generated)

    def loop(scope: Scope) -> Iterator[Piece]:
        outer = scope.get("loop")
        for index, item in enumerate(items(scope) or ()):
            scope[node.name], scope["loop"] = item, {"index": index, "first": index == 0}
            yield from body(scope)
        scope["loop"] = outer

    return loop


def compile_template(template: str, filters: Mapping[str, Callable] | None = None) -> Callable[[Mapping[str, Any]], Iterator[Piece]]:
    """A function that renders values to (text, whether the model learns to write it) pieces."""
    known = {**FILTERS, **(filters or {})}
    write = _writer(fold(parse(template), known), known, False)
    return lambda values: write(dict(values))
