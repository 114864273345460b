"""A small sandboxed template language for chat formats, compiled to Python closures.

A template has literal text, ``{{ value }}`` and the blocks ``{% for x in items %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}``, whose text a model is trained to
produce. Values are string and whole-number literals, names, fields (``message.role``), ``==``, ``!=``,
``+``, ``and``, ``or``, ``not``, parentheses and filters (``message.text | trim``). In a loop ``loop.first``,
``loop.last`` and ``loop.index0`` are set. Fields are looked up in the given dictionaries only: a template
can't call anything or reach any other attribute. A missing name or field is null, which prints nothing.

Templates are parsed to a syntax tree, constant parts are folded, and each node becomes a closure.
Loops read their items one at a time, so a conversation of any length can be rendered as it arrives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.S)
TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|().]))")


class TemplateError(ValueError):
    """A template that can't be compiled."""


class Node(NamedTuple):
    """A syntax tree node; ``args`` are its constants, then ``parts`` its children."""

    kind: str
    args: tuple = ()
    parts: tuple = ()


class Break:
    """Yielded by a rendering after each round of an outermost loop, where its text may be cut."""


def show(value: Any) -> str:
    return "" if value is None else str(value)


FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower}
PURE = {
    "eq": lambda a, b: a == b,
    "ne": lambda a, b: a != b,
    "add": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else show(a) + show(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


class _Values:
    """Parses the value of one tag by recursive descent: or, and, not, ==, +, filters, fields."""

    def __init__(self, source: str, filters: dict):
        self.filters, self.tokens, at = filters, [], 0
        source = source.strip()
        while at < len(source):
            if not (m := TOKEN.match(source, at)):
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self.tokens.append(m.groups())
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and (self.tokens[0][2] or self.tokens[0][3]) in wanted:
            token = self.tokens.pop(0)
            return token[2] or token[3]
        return None

    def whole(self) -> Node:
        value = self.any()
        if self.tokens:
            raise TemplateError(f"unexpected {next(filter(None, self.tokens[0]))!r}")
        return value

    def any(self) -> Node:
        left = self.all()
        while self.take("or"):
            left = Node("or", (), (left, self.all()))
        return left

    def all(self) -> Node:
        left = self.negated()
        while self.take("and"):
            left = Node("and", (), (left, self.negated()))
        return left

    def negated(self) -> Node:
        if self.take("not"):
            return Node("not", (), (self.negated(),))
        left = self.sum()
        while sign := self.take("==", "!="):
            left = Node("eq" if sign == "==" else "ne", (), (left, self.sum()))
        return left

    def sum(self) -> Node:
        left = self.filtered()
        while self.take("+"):
            left = Node("add", (), (left, self.filtered()))
        return left

    def filtered(self) -> Node:
        value = self.atom()
        while self.take("|"):
            name = self.tokens.pop(0)[2] if self.tokens else None
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = Node("filter", (name,), (value,))
        return value

    def atom(self) -> Node:
        if self.take("("):
            value = self.any()
            if not self.take(")"):
                raise TemplateError("a parenthesis isn't closed")
            return value
        text, number, name, sign = self.tokens.pop(0) if self.tokens else (None,) * 4
        if text:
            plain = re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1], flags=re.S)
            return Node("const", (plain,))
        if number:
            return Node("const", (int(number),))
        if not name:
            raise TemplateError(f"a value is missing before {sign or 'the end'!r}")
        path = [name]
        while self.take("."):
            if not self.tokens or not self.tokens[0][2]:
                raise TemplateError("a field name is missing")
            path.append(self.tokens.pop(0)[2])
        return Node("name", tuple(path))


def parse(source: str, filters: dict | None = None) -> Node:
    """The syntax tree of a template."""
    filters = FILTERS | (filters or {})
    # Every open block: its tag, its conditions or loop, and its finished and current bodies.
    stack: list[list] = [["", None, [], []]]
    at = 0
    for tag in TAG.finditer(source):
        if tag.start() > at:
            stack[-1][3].append(Node("const", (source[at : tag.start()],)))
        at = tag.end()
        if tag[1] is not None:
            stack[-1][3].append(_Values(tag[1], filters).whole())
            continue
        word, _, rest = tag[2].strip().partition(" ")
        top = stack[-1]
        if word == "for":
            m = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not m:
                raise TemplateError(f"a loop reads 'for x in items', not {rest!r}")
            stack.append(["for", (m[1], _Values(m[2], filters).whole()), [], []])
        elif word == "if":
            stack.append(["if", _Values(rest, filters).whole(), [], []])
        elif word == "generation":
            stack.append(["generation", None, [], []])
        elif word in ("elif", "else") and top[0] == "if" and top[1] is not None:
            top[2].append((top[1], Node("all", (), tuple(top[3]))))
            top[1], top[3] = (_Values(rest, filters).whole() if word == "elif" else None), []
        elif word == "end" + top[0] and top[0]:
            stack.pop()
            body = Node("all", (), tuple(top[3]))
            if top[0] == "for":
                done = Node("for", (top[1][0],), (top[1][1], body))
            elif top[0] == "generation":
                done = Node("generation", (), (body,))
            else:
                done = body if top[1] is None else Node("if", (), (top[1], body, Node("all")))
                for condition, earlier in reversed(top[2]):
                    done = Node("if", (), (condition, earlier, done))
            stack[-1][3].append(done)
        else:
            raise TemplateError(f"unexpected block {word!r}")
    if len(stack) > 1:
        raise TemplateError(f"block {stack[-1][0]!r} isn't closed")
    return Node("all", (), (*stack[0][3], Node("const", (source[at:],))))


def fold(node: Node, filters: dict | None = None) -> Node:
    """The same tree with constant values computed, decided branches chosen and neighbouring text joined."""
    filters = FILTERS | (filters or {})
    parts = tuple(fold(p, filters) for p in node.parts)
    constant = bool(parts) and all(p.kind == "const" for p in parts)
    if node.kind in PURE and constant:
        return Node("const", (PURE[node.kind](*(p.args[0] for p in parts)),))
    if node.kind == "filter" and constant:
        return Node("const", (filters[node.args[0]](show(parts[0].args[0])),))
    if node.kind == "if" and parts[0].kind == "const":
        return parts[1] if parts[0].args[0] else parts[2]
    if node.kind == "all":
        joined: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "all" else (p,))):
            if part.kind == "const" and joined and joined[-1].kind == "const":
                joined[-1] = Node("const", (show(joined[-1].args[0]) + show(part.args[0]),))
            elif part.kind != "const" or show(part.args[0]):
                joined.append(part)
        parts = tuple(joined)
    return Node(node.kind, node.args, parts)


def _value(node: Node, filters: dict) -> Callable[[dict], Any]:
    parts = [_value(p, filters) for p in node.parts]
    if node.kind == "const":
        return lambda names, value=node.args[0]: value
    if node.kind == "filter":
        return lambda names, f=filters[node.args[0]], of=parts[0]: f(show(of(names)))
    if node.kind == "and":
        return lambda names: parts[0](names) and parts[1](names)
    if node.kind == "or":
        return lambda names: parts[0](names) or parts[1](names)
    if node.kind in PURE:
        return lambda names, f=PURE[node.kind]: f(*(p(names) for p in parts))

    def look_up(names: dict) -> Any:
        for field in node.args:
            names = names.get(field) if isinstance(names, dict) else None
        return names

    return look_up


def _text(node: Node, filters: dict, outer: bool = True) -> Callable[[dict], Iterator]:
    if node.kind == "all":
        bodies = [_text(p, filters, outer) for p in node.parts]

        def every(names: dict) -> Iterator:
            for body in bodies:
                yield from body(names)

        return every
    if node.kind == "if":
        condition = _value(node.parts[0], filters)
        yes, no = (_text(p, filters, outer) for p in node.parts[1:])
        return lambda names: yes(names) if condition(names) else no(names)
    if node.kind == "generation":
        inner = _text(node.parts[0], filters, False)
        return lambda names: ((text, True) for text, _ in inner(names))
    if node.kind == "for":
        items, body, name = _value(node.parts[0], filters), _text(node.parts[1], filters, False), node.args[0]

        def loop(names: dict) -> Iterator:
            index, rest, none = 0, iter(items(names) or ()), object()
            item = next(rest, none)
            while item is not none:
                following = next(rest, none)
                state = {"index0": index, "first": index == 0, "last": following is none}
                yield from body(names | {name: item, "loop": state})
                if outer:
                    yield Break
                index, item = index + 1, following

        return loop
    value = _value(node, filters)
    return lambda names: iter([(show(value(names)), False)])


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[..., Iterator]:
    """A function of named values that yields the rendering as ``(text, generated)`` pairs and ``Break`` marks."""
    filters = FILTERS | (filters or {})
    render = _text(fold(parse(source, filters), filters), filters)
    return lambda **names: render(names)


def render(source: str, filters: dict | None = None, **names: Any) -> str:
    """The whole rendering of a template as one string."""
    chunks: Iterable = compile_template(source, filters)(**names)
    return "".join(chunk[0] for chunk in chunks if chunk is not Break)
